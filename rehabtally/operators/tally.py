"""Frequency tables, used to compute every exact quantile and rank in the library.

One pass with map-side combining reduces the data to a row per group and distinct value, so heavily
skewed values add no cost. The size of the result then determines the strategy: small groups use
plain window functions, while large groups are range-partitioned by value so that no task has to
process a whole group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from rehabtally.operators.lookup import (
    Lookup,
    TableSize,
    join_lookups,
    checkpoint_with_size,
)
from rehabtally.operators.reshape import (
    to_comparable_value,
    count_row_occurrences,
    drop_nulls,
    literal_array,
    melt,
)
from rehabtally.session import task_rows

# Constant column used as the grouping and join key when a frequency table has no keys.
_GLOBAL_GROUP_KEY = "_whole"

_RANGES_PER_TASK = 16
_MAX_RANGE_BITS = 15
_SAMPLES_PER_RANGE = 10
_SAMPLE_TEXT_BYTES = 32 << 20


@dataclass(frozen=True)
class FrequencyTable:
    """The count ``n`` of each ``value`` per group of ``keys``, or globally if there are no keys.

    ``rows`` is cheap to reread. ``size`` and ``largest_group`` are upper bounds on its total size
    and its row count per group.
    """

    rows: DataFrame
    keys: Sequence[str]
    size: TableSize
    largest_group: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        split_by: Sequence[str] = (),
    ) -> Self:
        """Count a column's values, excluding null keys and null, NaN or infinite values.

        With ``split_by``, each value has one row per level of those columns, including null.
        """
        values_df = df.select(
            *by, *split_by, to_comparable_value(df, column).alias("value")
        )
        return cls.from_counts(
            count_row_occurrences(drop_nulls(values_df, [*by, "value"])), by
        )

    @classmethod
    def of_each(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Self:
        """Count the values of several columns in one pass, adding column_name as a key."""
        return cls.of(melt(df, columns, keep=by), "value", [*by, "column_name"])

    @classmethod
    def from_counts(cls, counts_df: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Build a table from pre-aggregated counts, checkpointing it and measuring its size."""
        keyed_df = (
            counts_df if keys else counts_df.withColumn(_GLOBAL_GROUP_KEY, lit(0))
        )
        checkpointed_df, size = checkpoint_with_size(keyed_df)
        largest_group = size.rows
        if keys and size.rows > task_rows(checkpointed_df.sparkSession):
            [(largest_group,)] = (
                checkpointed_df.groupBy(*keys).count().agg(F.max("count")).collect()
            )
        return cls(checkpointed_df, keys, size, largest_group)

    @property
    def groups_fit_tasks(self) -> bool:
        return self.largest_group <= task_rows(self.rows.sparkSession)

    def filter(self, condition: Column) -> Self:
        return self._reduced_to(self.rows.filter(condition))

    def margin(self, value: Column | None = None, weight: Column | str = "n") -> Self:
        """Sum ``weight`` per group and value, marginalizing over the ``split_by`` levels.

        Pass ``value`` to group by another expression instead of the value column.
        """
        value = col("value") if value is None else value.alias("value")
        sums_df = self.rows.groupBy(*self._group, value).agg(F.sum(weight).alias("n"))
        return self._reduced_to(sums_df)

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Return one row of named aggregates per group, or exactly one row if there are no keys."""
        return self.rows.groupBy(*self.keys).agg(*_alias_columns(aggregates))

    def lookup(self, join_key: str, **columns: Column) -> Lookup:
        """Build a lookup of ``columns`` by group and value, with value aliased to ``join_key``."""
        lookup_df = self.rows.select(
            *self.keys, col("value").alias(join_key), *_alias_columns(columns)
        )
        return Lookup(lookup_df, [*self.keys, join_key], self.size)

    def with_columns(self, **columns: Column) -> Self:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to every row. Each must be a single aggregate function."""
        if self.groups_fit_tasks:
            window = Window.partitionBy(*self._group)
            return self.with_columns(
                **{name: agg.over(window) for name, agg in aggregates.items()}
            )
        totals_df = self.rows.groupBy(*self._group).agg(*_alias_columns(aggregates))
        return replace(
            self, rows=join_lookups(self.rows, Lookup.of(totals_df, self._group))
        )

    def with_sums_below(self, **weights: Column) -> Self:
        """Add the exclusive cumulative sum of each weight within its group, ordered by value."""
        if self.groups_fit_tasks:
            return self.with_columns(
                **{
                    name: _exclusive_cumsum(w, self._group, "value")
                    for name, w in weights.items()
                }
            )
        ranged_df = self._with_range()
        range_keys = [*self._group, "_range"]
        subtotals_df = ranged_df.groupBy(*range_keys).agg(
            *(F.sum(w).alias(k) for k, w in weights.items())
        )
        offsets = {
            f"_{name}": _exclusive_cumsum(col(name), self._group, "_range")
            for name in weights
        }
        joined_df = join_lookups(
            ranged_df,
            Lookup.of(
                subtotals_df.select(*range_keys, *_alias_columns(offsets)), range_keys
            ),
        )
        cumsums = {
            k: col(f"_{k}") + _exclusive_cumsum(w, range_keys, "value")
            for k, w in weights.items()
        }
        return replace(
            self, rows=joined_df.withColumns(cumsums).drop("_range", *offsets)
        )

    @property
    def _group(self) -> Sequence[str]:
        return self.keys or [_GLOBAL_GROUP_KEY]

    def _reduced_to(self, reduced_df: DataFrame) -> Self:
        """Wrap the reduced rows, remeasuring if this table is large, as they may now fit a task."""
        if self.size.rows <= task_rows(reduced_df.sparkSession):
            return replace(self, rows=reduced_df)
        return self.from_counts(reduced_df, self.keys)

    def _with_range(self) -> DataFrame:
        """Add ``_range``, an ID that splits rows into similarly sized ranges in value order.

        Range boundaries come from a sample bounded in rows and bytes. They are embedded in the plan
        as literals, so retried tasks see the same ranges. Each projection is a binary search step.
        """
        num_tasks = self.size.rows / task_rows(self.rows.sparkSession)
        depth = min(math.ceil(math.log2(_RANGES_PER_TASK * num_tasks)), _MAX_RANGE_BITS)
        fraction = min(1.0, _SAMPLES_PER_RANGE * 2**depth / self.size.rows)
        fraction = min(fraction, _SAMPLE_TEXT_BYTES / max(1, self.size.text_bytes))
        sample_table = self.rows.select("value").sample(fraction, seed=0).toArrow()
        sample = sorted(sample_table["value"].to_pylist())
        value_type = self.rows.schema["value"].dataType.simpleString()
        ranged_df = self.rows.withColumn("_range", lit(0))
        for level in range(min(depth, len(sample).bit_length())):
            num_ranges = 2 ** (level + 1)
            boundaries = [
                sample[i * len(sample) // num_ranges] for i in range(1, num_ranges, 2)
            ]
            boundary = get(literal_array(boundaries, value_type), "_range")
            range_bit = when(col("value") > boundary, 1).otherwise(0)
            ranged_df = ranged_df.withColumn("_range", 2 * col("_range") + range_bit)
        return ranged_df


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _exclusive_cumsum(
    weight: Column, partition_keys: Sequence[str], order: str
) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))
