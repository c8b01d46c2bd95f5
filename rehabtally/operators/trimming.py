"""Iteratively remove outliers from each group until none remain (sigma clipping)."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, sqrt, try_divide
from pyspark.sql.types import IntegerType, StructField, StructType

from rehabtally.functions.stats import TOLERANCE, exceeds
from rehabtally.operators.distribution import squared_deviations, with_moments
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint, task_rows


def trim_outliers(freq_table: FrequencyTable, max_zscore: float) -> FrequencyTable:
    """Trim outliers until convergence, adding each group's number of ``passes``.

    Each pass removes all values more than ``max_zscore`` sample standard deviations from the mean
    of the remaining values. Only passes that remove something are counted. A group whose distinct
    values fit in one task is trimmed within that task. Larger groups use distributed passes.
    """
    if freq_table.groups_fit_tasks:
        return replace(freq_table, rows=_trim_small_groups(freq_table, max_zscore))
    with_group_sizes = freq_table.with_totals(_values=count("*"))
    fits_in_task = col("_values") <= task_rows(freq_table.rows.sparkSession)
    small_groups_df = _trim_small_groups(
        with_group_sizes.filter(fits_in_task), max_zscore
    )
    large_groups_df = _trim_large_groups(
        with_group_sizes.filter(~fits_in_task), max_zscore
    )
    return FrequencyTable.from_counts(
        small_groups_df.unionByName(large_groups_df).drop("_values"), freq_table.keys
    )


def _trim_small_groups(freq_table: FrequencyTable, max_zscore: float) -> DataFrame:
    def trim_group(group: pa.Table) -> pa.Table:
        passes = 0
        while group.num_rows > 1:
            values = group["value"].to_numpy()
            counts = group["n"].to_numpy()
            abs_deviations = np.abs(values - values @ counts / counts.sum())
            std = np.sqrt(abs_deviations**2 @ counts / (counts.sum() - 1))
            is_outlier = abs_deviations - max_zscore * std > TOLERANCE
            if not is_outlier.any():
                break
            group = group.filter(~is_outlier)
            passes = passes + 1
        return group.append_column(
            "passes", pa.repeat(np.int32(passes), group.num_rows)
        )

    schema = StructType([*freq_table.rows.schema, StructField("passes", IntegerType())])
    return freq_table.rows.groupBy(*freq_table.keys).applyInArrow(trim_group, schema)


def _trim_large_groups(freq_table: FrequencyTable, max_zscore: float) -> DataFrame:
    std = sqrt(try_divide("squares", col("total") - 1))
    exceeds_threshold = exceeds(F.abs(col("value") - col("mean")), max_zscore * std)
    is_outlier = col("extreme")
    remaining = freq_table.with_columns(passes=lit(0))
    while freq_table.size.rows:
        flagged = (
            with_moments(remaining)
            .with_totals(squares=squared_deviations())
            .with_columns(extreme=coalesce(exceeds_threshold, lit(False)))
            .with_totals(shrinks=bool_or(is_outlier))
            .with_columns(passes=col("passes") + col("shrinks").cast("int"))
        )
        flagged_df = checkpoint(
            flagged.rows.select(*remaining.rows.columns, is_outlier)
        )
        if flagged_df.filter(is_outlier).isEmpty():
            break
        remaining = replace(
            remaining, rows=flagged_df.filter(~is_outlier).drop("extreme")
        )
    return remaining.rows
