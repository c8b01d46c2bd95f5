"""Queries for associations with session count: correlations, factors and condition effects."""

from pyspark.sql import DataFrame, SparkSession

from rehabtally.operators.rank_tests import with_fdr_significance
from rehabtally.plans import associations, conditions
from rehabtally.queries import inputs
from rehabtally.schema import EPISODE_KEY, TEXT_ATTRIBUTES
from rehabtally.session import checkpoint


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of age, minutes, condition count and session count."""
    return associations.compute_corr_matrix(inputs.load_episodes(spark, data_dir))


def episode_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank episodes by session count and by minutes, assigning the average rank to ties."""
    episodes = inputs.load_episodes(spark, data_dir).select(*EPISODE_KEY, "minutes")
    return associations.compute_episode_midranks(checkpoint(episodes))


def minutes_sessions_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Pearson correlation between minutes per application and session count."""
    return associations.compute_minutes_sessions_pearson(
        inputs.load_episodes(spark, data_dir)
    )


def minutes_sessions_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Spearman correlation between minutes per application and session count."""
    episodes = inputs.load_episodes(spark, data_dir).select("minutes", "sessions")
    return associations.compute_minutes_sessions_spearman(checkpoint(episodes))


def treatment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations with session count per frequent treatment."""
    episodes = inputs.load_episodes(spark, data_dir).drop("patient_id")
    return associations.compute_treatment_correlations(checkpoint(episodes))


def department_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test of session count across departments, including effect size."""
    return associations.compute_department_kruskal_wallis(
        inputs.load_episodes(spark, data_dir, "department")
    )


def department_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and quantify the difference in session count for each pair of departments."""
    return associations.compare_department_pairs(
        inputs.load_episodes(spark, data_dir, "department")
    )


def factor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical column for association with session count."""
    text_cols = (factor for factor in associations.FACTORS if factor in TEXT_ATTRIBUTES)
    return associations.screen_factors(
        inputs.load_episodes(spark, data_dir, *text_cols)
    )


def visit_condition_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode condition lists into one row per record and condition."""
    return conditions.explode_visit_conditions(
        inputs.load_cleaned_visits(spark, data_dir)
    )


def condition_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each episode's conditions as sparse 0/1 indicators."""
    return conditions.encode_condition_indicators(
        inputs.load_episodes(spark, data_dir, "conditions")
    )


def condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts of episodes with and without each chronic condition."""
    return conditions.compute_condition_effects(
        inputs.load_episodes(spark, data_dir, "conditions")
    )


def condition_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the condition effects that remain significant after false discovery rate correction."""
    return with_fdr_significance(condition_effects(spark, data_dir))


def top_condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five conditions by effect, with mean session counts with and without each."""
    return conditions.get_top_condition_effects(condition_effects(spark, data_dir))


def list_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each condition, allergy, diagnosis and body site on session count."""
    return conditions.compute_list_item_effects(
        inputs.load_episodes(spark, data_dir, *conditions.LIST_COLUMNS)
    )


def condition_effects_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each condition within each frequent treatment."""
    return conditions.compute_condition_effects_by_treatment(
        inputs.load_episodes(spark, data_dir, "conditions")
    )


def condition_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each pair of co-occurring conditions."""
    return conditions.compute_condition_pair_effects(
        inputs.load_episodes(spark, data_dir, "conditions")
    )
