"""Queries on treatment length (session count): distributions, group comparisons and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from rehabtally.plans import anomalies, charts, groups
from rehabtally.plans.grains import BOTH_SIDES, clean_records, to_episodes
from rehabtally.queries import inputs
from rehabtally.schema import EPISODE_KEY
from rehabtally.session import checkpoint
from rehabtally.sources.tables import read_table


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of session count."""
    return charts.compute_box_stats(
        charts.count_episodes_by_length(inputs.load_episodes(spark, data_dir))
    )


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count box plot statistics by age group, sex, department and blood type."""
    episodes = inputs.load_episodes(spark, data_dir, "sex", "department", "blood_type")
    return charts.compute_grouped_box_stats(episodes)


def sessions_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes in 30 equal-width bins of session count."""
    return charts.compute_sessions_histogram(
        charts.count_episodes_by_length(inputs.load_episodes(spark, data_dir))
    )


def sessions_kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density curve to overlay on the session count histogram."""
    return charts.compute_sessions_kde_curve(
        charts.count_episodes_by_length(inputs.load_episodes(spark, data_dir))
    )


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count density and box plot statistics by number of chronic conditions."""
    return charts.compute_violin_density(inputs.load_episodes(spark, data_dir))


def sessions_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of episodes with each planned session count."""
    return charts.compute_sessions_value_share(
        charts.count_episodes_by_length(inputs.load_episodes(spark, data_dir))
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted scatter plot points of age and minutes against session count."""
    return charts.compute_scatter_points(inputs.load_episodes(spark, data_dir))


def department_mean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session count per department."""
    return groups.compute_department_mean_sessions(
        inputs.load_episodes(spark, data_dir, "department")
    )


def condition_count_mean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session count per chronic condition count, including fractional averages."""
    return groups.compute_mean_sessions_by(
        inputs.load_episodes(spark, data_dir), "condition_count"
    )


def age_group_mean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session count for each of the six age groups."""
    return groups.compute_age_group_mean_sessions(inputs.load_episodes(spark, data_dir))


def nationality_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize domestic, foreign and other records, listing each group's nationality spellings."""
    return groups.summarize_nationality_groups(
        clean_records(read_table(spark, data_dir, "visits"))
    )


def nationality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean session counts of domestic and foreign patients for each treatment."""
    return groups.compare_nationality_groups(
        inputs.load_cleaned_visits(spark, data_dir)
    )


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank body sites by ascending mean session count."""
    return groups.summarize_sites(inputs.load_episodes(spark, data_dir, "sites"))


def additive_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares effects of treatment and department on session count."""
    return groups.fit_department_effects(
        inputs.load_episodes(spark, data_dir, "department")
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ages, session counts and minutes outside their IQR fences."""
    episodes = inputs.load_episodes(spark, data_dir).drop("condition_count")
    return anomalies.find_iqr_outliers(checkpoint(episodes))


def outlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier percentage for age, session count and minutes."""
    return anomalies.compute_outlier_rate(inputs.load_episodes(spark, data_dir))


def treatment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline statistics for each frequent treatment."""
    return anomalies.compute_treatment_stats(inputs.load_episodes(spark, data_dir))


def side_neutral_treatment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment baselines, merging the left and right variants of each treatment."""
    cleaned = clean_records(inputs.read_visits(spark, data_dir), side_words=BOTH_SIDES)
    return anomalies.compute_treatment_stats(to_episodes(cleaned, texts=()))


def approx_treatment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of age, session count and minutes per frequent treatment."""
    return anomalies.approx_treatment_quartiles(inputs.load_episodes(spark, data_dir))


def deviation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each episode's session count deviates from its treatment baseline."""
    episodes = inputs.load_episodes(spark, data_dir).select(*EPISODE_KEY)
    return anomalies.compute_deviation_scores(checkpoint(episodes))


def treatment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes whose session count is anomalous for their treatment."""
    episodes = checkpoint(inputs.load_episodes(spark, data_dir))
    return anomalies.find_treatment_anomalies(
        episodes, anomalies.compute_treatment_stats(episodes)
    )


def iterative_anomaly_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment baselines, iteratively removing outlier episodes until none remain."""
    return anomalies.compute_trimmed_baselines(inputs.load_episodes(spark, data_dir))
