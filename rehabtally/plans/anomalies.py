"""Detect global outliers and planned lengths that are anomalous for their treatment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from rehabtally.functions.stats import exceeds, sample_std
from rehabtally.operators import distribution
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import fill_missing_keys, get_existing_columns
from rehabtally.operators.sketches import approx_quartiles
from rehabtally.operators.tally import FrequencyTable
from rehabtally.operators.trimming import trim_outliers
from rehabtally.schema import EPISODE_KEY, MEASURES

SCREENED_COLUMNS = ("age", "sessions", "minutes")

# A treatment needs more episodes than this to have a baseline.
RARE_TREATMENT_THRESHOLD = 10
# A length is anomalous if its absolute z-score or ratio to the baseline mean exceeds these limits.
MAX_ZSCORE = 3
MAX_RATIO = 2


def find_iqr_outliers(episodes: DataFrame) -> DataFrame:
    """Return the ages, lengths and minutes outside their IQR fences. Scans episodes twice."""
    outliers_df = distribution.find_outliers(
        episodes, SCREENED_COLUMNS, keep=EPISODE_KEY
    )
    return outliers_df.select(
        "column_name", *EPISODE_KEY, "value", "lower_fence", "upper_fence"
    )


def compute_outlier_rate(episodes: DataFrame) -> DataFrame:
    """Compute the percentage of ages, lengths and minutes outside their IQR fences."""
    box_stats_df = distribution.box_plot_stats(
        FrequencyTable.of_each(episodes, SCREENED_COLUMNS)
    )
    counts_df = fill_missing_keys(
        box_stats_df, "column_name", SCREENED_COLUMNS, zeros=["n", "n_outliers"]
    )
    return with_outlier_percent(
        counts_df.select("column_name", "n", "q1", "q3", "n_outliers")
    )


def with_outlier_percent(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("percent", try_divide(100.0 * col("n_outliers"), "n"))


def compute_treatment_stats(episodes: DataFrame) -> DataFrame:
    """Compute each frequent treatment's baseline: length mean and std, and other measure means."""
    measures = get_existing_columns(episodes, ("minutes", "age", "condition_count"))
    return (
        episodes.groupBy("treatment")
        .agg(
            count("*").alias("n_episodes"),
            avg("sessions").alias("mean_sessions"),
            sample_std(col("sessions")).alias("std_sessions"),
            *(avg(name).alias(f"mean_{name}") for name in measures),
        )
        .filter(col("n_episodes") > RARE_TREATMENT_THRESHOLD)
    )


def filter_frequent_treatments(episodes: DataFrame) -> DataFrame:
    """Keep the episodes whose treatment is frequent enough to have a baseline."""
    frequent_treatments = Lookup.of(
        compute_treatment_stats(episodes).select("treatment"), ["treatment"]
    )
    return join_lookups(episodes, frequent_treatments, how="left_semi")


def approx_treatment_quartiles(
    episodes: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the quartiles of age, length and minutes for each frequent treatment."""
    quartiles_df = approx_quartiles(
        episodes, SCREENED_COLUMNS, ["treatment"], rank_error
    )
    return quartiles_df.filter(col("n_rows") > RARE_TREATMENT_THRESHOLD).drop("n_rows")


def score_against_baselines(df: DataFrame, baselines: Lookup) -> DataFrame:
    """Inner-join rows to their treatment baseline and add diff, ratio and zscore."""
    deviation = col("sessions") - col("mean_sessions")
    return join_lookups(df, baselines, how="inner").withColumns(
        {
            "diff": F.abs(deviation),
            "ratio": try_divide("sessions", "mean_sessions"),
            "zscore": try_divide(deviation, "std_sessions"),
        }
    )


def is_anomaly() -> Column:
    """Flag scored rows above the z-score or ratio limit. A low ratio alone is not an anomaly."""
    return exceeds(F.abs("zscore"), MAX_ZSCORE) | exceeds(col("ratio"), MAX_RATIO)


def compute_deviation_scores(episodes: DataFrame) -> DataFrame:
    """Score each episode's deviation from its treatment baseline. Scans episodes twice."""
    baselines = compute_treatment_stats(episodes).select(
        "treatment", "mean_sessions", "std_sessions"
    )
    scored_df = score_against_baselines(episodes, Lookup.of(baselines, ["treatment"]))
    return scored_df.select(
        *EPISODE_KEY, "mean_sessions", "std_sessions", "diff", "ratio", "zscore"
    )


def find_treatment_anomalies(episodes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return episodes of anomalous length with baselines from :func:`compute_treatment_stats`."""
    scored_df = score_against_baselines(episodes, Lookup.of(baselines, ["treatment"]))
    mean_columns = (f"mean_{name}" for name in ("sessions", *MEASURES))
    return scored_df.filter(is_anomaly()).select(
        *EPISODE_KEY, "diff", "ratio", "zscore", *MEASURES, *mean_columns
    )


def compute_trimmed_baselines(episodes: DataFrame) -> DataFrame:
    """Compute robust treatment baselines by iteratively removing outliers until none remain."""
    length_counts = FrequencyTable.of(
        episodes, "sessions", by=["treatment"]
    ).with_totals(n_episodes=F.sum("n"))
    frequent_treatments = length_counts.filter(
        col("n_episodes") > RARE_TREATMENT_THRESHOLD
    )
    trimmed = distribution.with_moments(trim_outliers(frequent_treatments, MAX_ZSCORE))
    return trimmed.summarize(
        n_episodes=F.max("n_episodes"),
        n_kept=F.sum("n"),
        rounds=F.max("passes"),
        mean_sessions=F.max("mean"),
        std_sessions=distribution.weighted_sample_std(),
        min_sessions=F.min("value"),
        max_sessions=F.max("value"),
    )
