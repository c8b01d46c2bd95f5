"""Exact summaries of numeric distributions, each computed from a :class:`FrequencyTable`."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from rehabtally.functions.stats import exceeds, flush_to_zero
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import melt
from rehabtally.operators.tally import FrequencyTable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQR_MULTIPLIER = 1.5


def with_moments(freq_table: FrequencyTable) -> FrequencyTable:
    """Add each group's ``total`` count, number of distinct values (``n_values``) and ``mean``."""
    totals = freq_table.with_totals(
        total=F.sum("n"), n_values=count("*"), value_sum=F.sum(col("value") * col("n"))
    )
    exact_mean = when(col("n_values") == 1, col("value"))
    return totals.with_columns(
        mean=exact_mean.otherwise(col("value_sum") / col("total"))
    )


def squared_deviations() -> Column:
    """Return an aggregate for the sum of squared deviations. Requires :func:`with_moments`."""
    return F.sum(col("n") * F.pow(col("value") - col("mean"), 2))


def weighted_sample_std() -> Column:
    """Return an aggregate for the sample standard deviation. Requires :func:`with_moments`."""
    return sqrt(try_divide(squared_deviations(), F.sum("n") - 1))


def _with_cumulative_counts(freq_table: FrequencyTable) -> FrequencyTable:
    """Add the moments and the number of smaller values in the group (``below``)."""
    return with_moments(freq_table).with_sums_below(below=col("n"))


def _quantile(p: float) -> Column:
    """Return an aggregate for the quantile, linearly interpolated at position (n - 1) * p.

    Requires :func:`_with_cumulative_counts`. Only the one or two values at that position have a
    nonzero weight.
    """
    position = (col("total") - 1) * p

    def cumulative_weight(index: Column) -> Column:
        return greatest(lit(0.0), least(lit(1.0), index - position))

    weight = cumulative_weight(col("below") + col("n")) - cumulative_weight(
        col("below")
    )
    return F.sum(col("value") * weight)


def _quartiles() -> dict[str, Column]:
    return {name: _quantile(p) for name, p in QUARTILES.items()}


def describe(freq_table: FrequencyTable) -> DataFrame:
    """Compute n, mean, sample std, min, exact interpolated quartiles and max per group."""
    return _with_cumulative_counts(freq_table).summarize(
        n=zeroifnull(F.sum("n")),
        mean=F.max("mean"),
        std=weighted_sample_std(),
        min=F.min("value"),
        **_quartiles(),
        max=F.max("value"),
    )


def outlier_fences() -> dict[str, Column]:
    """Return the lower and upper outlier fences, computed from the q1 and q3 columns."""
    margin = FENCE_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def is_outlier() -> Column:
    """Return whether ``value`` is strictly outside the fences. Requires the q1 and q3 columns."""
    lower, upper = outlier_fences().values()
    return exceeds(lower, col("value")) | exceeds(col("value"), upper)


def box_plot_stats(freq_table: FrequencyTable) -> DataFrame:
    """Compute box plot statistics per group: n, quartiles, whiskers and n_outliers.

    A whisker extends to the furthest value within its fence and never ends inside the box.
    """
    inlier = when(~is_outlier(), col("value"))
    with_quartiles = _with_cumulative_counts(freq_table).with_totals(**_quartiles())
    return with_quartiles.summarize(
        n=zeroifnull(F.sum("n")),
        **{name: F.max(name) for name in QUARTILES},
        whisker_low=F.min(least(inlier, col("q1"))),
        whisker_high=F.max(greatest(inlier, col("q3"))),
        n_outliers=zeroifnull(F.sum(when(is_outlier(), col("n")))),
    )


def find_outliers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the values of ``columns`` outside their column's fences, with the ``keep`` columns.

    ``df`` is scanned twice, so it should be materialized first.
    """
    quartiles = describe(FrequencyTable.of_each(df, columns)).select(
        "column_name", "q1", "q3"
    )
    values = join_lookups(
        melt(df, columns, keep), Lookup.of(quartiles, ["column_name"]), how="inner"
    )
    return values.filter(is_outlier()).withColumns(outlier_fences()).drop("q1", "q3")


def compute_histogram(freq_table: FrequencyTable, bins: int) -> DataFrame:
    """Count values in equal-width bins from each group's min to its max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A group with a
    single distinct value uses a range of width 1.
    """
    low, high = col("low"), col("high")
    padding = when(low == high, 0.5).otherwise(0.0)
    with_bounds = freq_table.with_totals(
        low=F.min("value"), high=F.max("value")
    ).with_columns(low=low - padding, high=high + padding, is_first=col("value") == low)
    scaled = try_divide(bins * (col("value") - low), high - low)
    bin_index = least(floor(scaled), lit(bins - 1)).cast("int")
    # Keep empty bins by exploding each group's minimum into all other bins with a count of 0.
    all_bins = when(col("is_first"), sequence(lit(0), lit(bins - 1)))
    counts = (
        with_bounds.rows.withColumn(
            "bin", explode(all_bins.otherwise(array(bin_index)))
        )
        .groupBy(*freq_table.keys, "bin", low, high)
        .agg(F.sum(when(col("bin") == bin_index, col("n")).otherwise(0)).alias("n"))
    )
    return counts.select(
        *freq_table.keys,
        "bin",
        (low + col("bin") * (high - low) / bins).alias("bin_low"),
        (low + (col("bin") + 1) * (high - low) / bins).alias("bin_high"),
        "n",
    )


def scott_bandwidth(std: Column, n: Column) -> Column:
    return std * F.pow(n, -0.2)


def density(
    freq_table: FrequencyTable, num_points: int, padding: float = 0.0
) -> DataFrame:
    """Compute the exact Gaussian kernel density estimate per group, using Scott's bandwidth.

    The evenly spaced grid runs from ``low`` to ``high``, which lie ``padding`` bandwidths beyond
    the group's min and max. A group with one distinct value has no variance and produces no rows.
    """
    with_stats = with_moments(freq_table).with_totals(
        squares=squared_deviations(), low=F.min("value"), high=F.max("value")
    )
    std = sqrt(try_divide("squares", col("total") - 1))
    bandwidth = scott_bandwidth(std, col("total"))
    centres = with_stats.with_columns(
        bandwidth=bandwidth,
        low=col("low") - padding * bandwidth,
        high=col("high") + padding * bandwidth,
    )
    return sum_kernels(
        centres.rows.filter(col("n_values") > 1), freq_table.keys, num_points
    )


def sum_kernels(centres: DataFrame, keys: Sequence[str], num_points: int) -> DataFrame:
    """Sum the weighted Gaussian kernels at each grid point.

    ``centres`` must have the columns value and n, plus its group's total, bandwidth, low and high.
    """
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    distance = (col("x") - col("value")) / bandwidth
    kernel = exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        centres.withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", low + col("point") * (high - low) / (num_points - 1))
        .groupBy(*keys, "point")
        .agg(
            F.max("x").alias("x"),
            flush_to_zero(F.sum(kernel * col("n") / col("total"))).alias("density"),
            *(F.max(name).alias(name) for name in ("total", "low", "high")),
        )
    )
