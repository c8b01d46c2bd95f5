"""Aggregated data for treatment length charts, small enough for any plotting tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from rehabtally.operators import distribution
from rehabtally.operators.reshape import (
    count_row_occurrences,
    drop_nulls,
    create_literal_table,
)
from rehabtally.operators.tally import FrequencyTable
from rehabtally.plans.groups import with_age_group
from rehabtally.schema import STANDARD_SESSIONS, UNKNOWN

BOX_FACTORS = ("age_group", "sex", "department", "blood_type")
HISTOGRAM_BINS = 30
CURVE_POINTS = 200
VIOLIN_POINTS = 100
VIOLIN_OVERHANG_BANDWIDTHS = 2


def count_episodes_by_length(episodes: DataFrame) -> FrequencyTable:
    """Count episodes per planned length, the only input the univariate length charts need."""
    return FrequencyTable.of(episodes, "sessions")


def compute_box_stats(length_counts: FrequencyTable) -> DataFrame:
    """Compute box plot statistics for treatment length, as one row."""
    return distribution.box_plot_stats(length_counts)


def compute_grouped_box_stats(episodes: DataFrame) -> DataFrame:
    """Compute box plot statistics for length by age group, sex, department and blood type.

    Null departments form their own group; nulls in the other factors are excluded.
    """
    factors_df = with_age_group(episodes).fillna(UNKNOWN, "department")
    levels_df = factors_df.unpivot("sessions", BOX_FACTORS, "factor", "level")
    return distribution.box_plot_stats(
        FrequencyTable.of(levels_df, "sessions", by=["factor", "level"])
    )


def compute_sessions_histogram(
    length_counts: FrequencyTable, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count episodes in equal-width bins of treatment length."""
    return distribution.compute_histogram(length_counts, bins)


def compute_sessions_kde_curve(
    length_counts: FrequencyTable, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the KDE of treatment length, also ``scaled`` to overlay a histogram of ``bins``."""
    curve_df = distribution.density(length_counts, CURVE_POINTS)
    scale_factor = col("total") * (col("high") - col("low")) / bins
    scaled_density = (col("density") * scale_factor).alias("scaled")
    return curve_df.select("point", "x", "density", scaled_density)


def compute_violin_density(episodes: DataFrame) -> DataFrame:
    """Compute a density curve and box plot statistics of length per chronic condition count.

    A group with only one distinct length has no curve and gets one row with a null density.
    """
    length_counts = FrequencyTable.of(episodes, "sessions", by=["condition_count"])
    curves_df = distribution.density(
        length_counts, VIOLIN_POINTS, VIOLIN_OVERHANG_BANDWIDTHS
    )
    box_stats_df = distribution.box_plot_stats(length_counts).drop("n_outliers")
    return box_stats_df.join(curves_df, "condition_count", "left").select(
        "condition_count",
        coalesce("point", lit(0)).alias("point"),
        coalesce("x", "median").alias("x"),
        "density",
        *box_stats_df.drop("condition_count").columns,
    )


def compute_sessions_value_share(length_counts: FrequencyTable) -> DataFrame:
    """Compute the share of episodes at each length. The standard length always has a row."""
    standard_df = create_literal_table(
        length_counts.rows.sparkSession, value=[STANDARD_SESSIONS], n=[0]
    )
    counts_df = length_counts.rows.select("value", "n").unionByName(standard_df)
    freq_table = FrequencyTable.from_counts(
        counts_df.groupBy("value").agg(F.sum("n").alias("n"))
    )
    return freq_table.with_totals(total=F.sum("n")).rows.select(
        col("value").alias("sessions"),
        "n",
        try_divide("n", "total").alias("share"),
        (col("value") == STANDARD_SESSIONS).alias("is_standard"),
    )


def compute_scatter_points(episodes: DataFrame) -> DataFrame:
    """Return distinct points with counts for scatter plots of age and minutes against length."""
    points_df = drop_nulls(
        episodes.unpivot("sessions", ["age", "minutes"], "x_name", "x"), ["x"]
    )
    return count_row_occurrences(points_df.select("x_name", "x", "sessions"))
