"""Approximate aggregations with bounded error, for when a frequency table is too large to shuffle.

Every row is scanned, but each task emits only a fixed-size sketch per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from rehabtally.functions.stats import finite_or_null
from rehabtally.operators.distribution import (
    QUARTILES,
    is_outlier,
    scott_bandwidth,
    sum_kernels,
)
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import drop_nulls, melt

# 2^14 HyperLogLog registers give the distinct count a standard error of 0.8%.
_REGISTER_BITS = 14
# This many counters per reportable value keeps the count error under a tenth of the threshold.
_COUNTERS_PER_VALUE = 40
# This grid resolution keeps a kernel within 0.2% of its true value over its effective support.
_CELLS_PER_BANDWIDTH = 64


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (n_filled) and its approx_distinct count."""

    def distinct_count_struct(name: str) -> Column:
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashed, _REGISTER_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(distinct_count_struct, columns)).alias("_columns")).select(
        inline("_columns")
    )


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return values estimated to make up at least ``min_share`` of each column's non-null rows."""
    k = lit(int(2 / min_share))
    max_items_tracked = lit(int(_COUNTERS_PER_VALUE / min_share))

    def top_k_struct(name: str) -> Column:
        top_k = call_function(
            "approx_top_k", col(name).cast("string"), k, max_items_tracked
        )
        return struct(
            lit(name).alias("column_name"),
            top_k.alias("top"),
            count(name).alias("n_filled"),
        )

    sketches_df = df.agg(array(*map(top_k_struct, columns)).alias("_columns"))
    return (
        sketches_df.select(inline("_columns"))
        .select("column_name", inline("top").alias("value", "approx_count"), "n_filled")
        .filter(col("value").isNotNull())
        .filter(col("approx_count") >= min_share * col("n_filled"))
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float
) -> DataFrame:
    """Return approximate quartiles and exact n_rows, n, min and max per group and column.

    The rank of an estimate is off by at most ``rank_error`` times n.
    """
    accuracy = int(2 / rank_error)

    def summary_struct(name: str) -> Column:
        value = finite_or_null(col(name))
        estimates = percentile_approx(value, list(QUARTILES.values()), accuracy)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(value).alias("n"),
            F.min(value).alias("min"),
            *(
                estimates[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(value).alias("max"),
        )

    summaries_df = (
        drop_nulls(df, by)
        .groupBy(*by)
        .agg(array(*map(summary_struct, columns)).alias("_columns"))
    )
    return summaries_df.select(*by, inline("_columns"))


def approx_outlier_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float
) -> DataFrame:
    """Return n, approximate q1 and q3, and n_outliers per group and column.

    The outlier count is exact for the IQR fences derived from the approximate quartiles.
    """
    keys = [*by, "column_name"]
    quartiles_df = approx_quartiles(df, columns, by, rank_error).select(
        *keys, "q1", "q3"
    )
    values_df = drop_nulls(melt(df, columns, keep=by), ["value"])
    return (
        join_lookups(values_df, Lookup.of(quartiles_df, keys), how="inner")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            count_if(is_outlier()).alias("n_outliers"),
        )
    )


def approx_density(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], num_points: int
) -> DataFrame:
    """Compute a binned Gaussian kernel density estimate from min to max per group and column.

    Values in the same grid cell share one kernel at their mean. Cell width scales with the
    bandwidth rather than the range, so extreme outliers do not reduce accuracy. Constant groups
    produce no rows.
    """
    keys = [*by, "column_name"]
    values_df = drop_nulls(melt(df, columns, keep=by), [*by, "value"])
    stats_df = values_df.groupBy(*keys).agg(
        count("*").alias("total"),
        scott_bandwidth(stddev_samp("value"), count("*")).alias("bandwidth"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    stats_lookup = Lookup.of(stats_df.filter(col("low") < col("high")), keys)
    cell_index = floor(
        (col("value") - col("low")) / col("bandwidth") * _CELLS_PER_BANDWIDTH
    )
    centroids_df = (
        join_lookups(values_df, stats_lookup, how="inner")
        .groupBy(*stats_df.columns, cell_index)
        .agg(avg("value").alias("value"), count("*").alias("n"))
    )
    return sum_kernels(centroids_df, keys, num_points)
