"""Partitioning by key in a single shuffle, excluding groups that are too large for one task."""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rand, when, xxhash64

from rehabtally.operators.reshape import drop_nulls
from rehabtally.session import task_rows
from rehabtally.sources.tables import write_bucketed_table

_SAMPLES_PER_TASK = 100
_MAX_LARGE_KEYS = 10_000


class GroupsBySize(NamedTuple):
    """The rows of small groups, the task count they need, and the rows of any large groups."""

    small: DataFrame
    tasks: int
    large: DataFrame | None


class PartitionedGroups(NamedTuple):
    """The rows of small groups, partitioned by key, and the rows of any large groups."""

    small: DataFrame
    large: DataFrame | None

    def refined(self, keys: Sequence[str]) -> Self:
        """Prepare for a finer grouping by dropping rows with a null in ``keys``.

        ``keys`` must include the partition keys, so that no shuffle is needed.
        """
        return type(self)(
            *(None if df is None else drop_nulls(df, keys) for df in self)
        )


def repartition_small_groups(df: DataFrame, keys: Sequence[str]) -> PartitionedGroups:
    """Repartition by key the groups that :func:`split_by_group_size` classifies as small."""
    small, num_tasks, large = split_by_group_size(df, keys)
    return PartitionedGroups(small.repartition(num_tasks, *keys), large)


def repartition_and_materialize(
    df: DataFrame, keys: Sequence[str]
) -> PartitionedGroups:
    """Like :func:`repartition_small_groups`, but bucketed so later groupings share one shuffle."""
    small, num_tasks, large = split_by_group_size(df, keys)
    return PartitionedGroups(write_bucketed_table(small, num_tasks, keys), large)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> GroupsBySize:
    """Split off the groups estimated from a sample to exceed half the per-task row limit.

    Each row counts as ``weight`` rows. A group is never divided between the two sides, so sampling
    only affects load balancing, never results. If there are too many large keys to collect, all
    groups are treated as large. Rows with a null key are dropped.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    max_rows = task_rows(spark)
    weight = lit(1) if weight is None else weight
    rows_per_sample = max(1.0, max_rows / _SAMPLES_PER_TASK)
    non_null = drop_nulls(df, keys)
    sample = drop_nulls(df.filter(rand(0) * rows_per_sample < weight), keys)
    sizes = sample.groupBy(key_hash.alias("key")).agg(
        F.sum(greatest(weight, lit(rows_per_sample))).alias("n")
    )
    size_summary = sizes.groupBy(when(2 * col("n") > max_rows, col("key"))).sum("n")
    large_sizes = dict(size_summary.limit(_MAX_LARGE_KEYS + 1).collect())
    if len(large_sizes) > _MAX_LARGE_KEYS:
        return GroupsBySize(non_null.limit(0), 1, non_null)
    num_tasks = max(
        math.ceil(large_sizes.pop(None, 0) / (2 * max_rows)),
        spark.sparkContext.defaultParallelism,
    )
    if not large_sizes:
        return GroupsBySize(non_null, num_tasks, None)
    is_large = key_hash.isin(list(large_sizes))
    return GroupsBySize(
        non_null.filter(~is_large), num_tasks, non_null.filter(is_large)
    )
