"""Correlations and rank tests to find measures and factors associated with treatment length."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from rehabtally.functions.stats import correlation_p, is_significant
from rehabtally.functions.text import normalize_text
from rehabtally.operators.correlation import linear_correlations, rank_correlations
from rehabtally.operators.rank_tests import (
    effect_columns,
    kruskal_wallis,
    compute_level_pair_effects,
)
from rehabtally.operators.ranking import with_midranks
from rehabtally.operators.reshape import fill_missing_keys
from rehabtally.plans.anomalies import filter_frequent_treatments
from rehabtally.plans.conditions import MIN_COHORT_SIZE
from rehabtally.plans.groups import with_age_group
from rehabtally.schema import EPISODE_KEY, MEASURES, UNKNOWN

FACTORS = (
    "sex",
    "blood_type",
    "nationality",
    "age_group",
    "department",
    "treatment",
    "diagnoses",
    "sites",
    "allergies",
    "conditions",
)


def compute_corr_matrix(episodes: DataFrame) -> DataFrame:
    """Compute the Pearson matrix of age, minutes, condition count and length, one row per cell."""
    pairs = list(combinations_with_replacement((*MEASURES, "sessions"), 2))
    swapped_pair = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    cells = array_distinct(array(struct("column_a", "column_b"), swapped_pair))
    return linear_correlations(episodes, pairs).select(inline(cells), "n", "r")


def compute_episode_midranks(episodes: DataFrame) -> DataFrame:
    """Compute each episode's midrank by length and by minutes. Scans episodes three times."""
    return with_midranks(
        episodes.select(*EPISODE_KEY, "minutes"), ["sessions", "minutes"]
    )


def compute_minutes_sessions_pearson(episodes: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of minutes and length.

    Any two points are collinear, so the p-value is 1 when n is 2 and r is defined.
    """
    n, r = col("n"), col("r")
    p = when((n == 2) & r.isNotNull(), 1.0).otherwise(correlation_p(r, n))
    return linear_correlations(episodes, [("minutes", "sessions")]).select(
        n, r, p.alias("p")
    )


def compute_minutes_sessions_spearman(episodes: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of minutes and length. Scans episodes three times."""
    p = correlation_p(col("rho"), col("n"))
    return rank_correlations(episodes, [("minutes", "sessions")]).select(
        "n", "rho", p.alias("p")
    )


def compute_treatment_correlations(episodes: DataFrame) -> DataFrame:
    """Compute each measure's correlation with length within each frequent treatment.

    Scans episodes several times.
    """
    pairs = [(measure, "sessions") for measure in MEASURES]
    correlations_df = rank_correlations(
        filter_frequent_treatments(episodes), pairs, by=["treatment"]
    )
    return correlations_df.drop("column_b").withColumnRenamed("column_a", "predictor")


def compute_department_kruskal_wallis(episodes: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test of length across departments, returning one row."""
    return kruskal_wallis(
        episodes.fillna(UNKNOWN, "department"), "sessions", "department"
    )


def screen_factors(episodes: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test of length for each categorical column, for feature selection."""
    levels_df = with_age_group(episodes).unpivot("sessions", FACTORS, "factor", "level")
    results_df = kruskal_wallis(
        levels_df.fillna(UNKNOWN, "level"), "sessions", "level", by=["factor"]
    )
    all_factors_df = fill_missing_keys(results_df, "factor", FACTORS, zeros=["n", "k"])
    return all_factors_df.withColumn("significant", is_significant(col("p")))


def compare_department_pairs(episodes: DataFrame) -> DataFrame:
    """Compare length between department pairs. A positive cohens_d means longer in department_b."""
    normalized_df = episodes.withColumn(
        "department", normalize_text(coalesce("department", lit(UNKNOWN)))
    )
    return compute_level_pair_effects(
        normalized_df, "sessions", "department", MIN_COHORT_SIZE
    ).select(
        col("level_a").alias("department_a"),
        col("level_b").alias("department_b"),
        *effect_columns(without="a", with_="b"),
    )
