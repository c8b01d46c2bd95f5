"""Statistical queries on continuous measures, where almost every value is distinct."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rehabtally.operators import sketches
from rehabtally.operators.correlation import rank_correlations
from rehabtally.operators.distribution import box_plot_stats
from rehabtally.operators.rank_tests import kruskal_wallis
from rehabtally.operators.tally import FrequencyTable
from rehabtally.plans.anomalies import with_outlier_percent
from rehabtally.plans.charts import CURVE_POINTS
from rehabtally.sources.tables import read_table


def continuous_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of event values per event type."""
    return box_plot_stats(
        FrequencyTable.of(
            read_table(spark, data_dir, "events"), "value", by=["event_type"]
        )
    )


def continuous_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test of event values across event types, using exact ranks."""
    return kruskal_wallis(read_table(spark, data_dir, "events"), "value", "event_type")


def continuous_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the four lineitem measures."""
    measures = ("l_discount", "l_extendedprice", "l_quantity", "l_tax")
    line_items = read_table(spark, data_dir, "lineitem")
    return rank_correlations(line_items, list(combinations(measures, 2)))


def approx_outlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier percentage per event type, using approximate IQR fences."""
    events = read_table(spark, data_dir, "events")
    counts = sketches.approx_outlier_counts(
        events, ["value"], ["event_type"], rank_error=0.001
    )
    return with_outlier_percent(counts.drop("column_name"))


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of event values per event type."""
    events = read_table(spark, data_dir, "events")
    curves = sketches.approx_density(events, ["value"], ["event_type"], CURVE_POINTS)
    return curves.select("event_type", "point", "x", "density")
