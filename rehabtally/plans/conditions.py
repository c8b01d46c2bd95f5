"""Parse chronic condition lists and measure each item's effect on treatment length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from rehabtally.functions.lists import distinct_items, normalized_items, split_items
from rehabtally.operators.itemsets import multi_hot_encode
from rehabtally.operators.rank_tests import (
    compute_item_effects,
    compute_item_pair_effects,
)
from rehabtally.plans.anomalies import RARE_TREATMENT_THRESHOLD
from rehabtally.schema import EPISODE_KEY, UNKNOWN

LIST_COLUMNS = ("conditions", "allergies", "diagnoses", "sites")

# A cohort is tested if it has at least this many episodes.
MIN_COHORT_SIZE = 6


def explode_visit_conditions(cleaned_df: DataFrame) -> DataFrame:
    """Explode each record into one row per listed condition, without normalizing the names.

    A record with a null list gets a placeholder row flagged is_filled; filter those out to keep
    only recorded conditions.
    """
    exploded_items = posexplode(split_items(col("conditions"), UNKNOWN)).alias(
        "index", "item"
    )
    return cleaned_df.select("*", exploded_items).select(
        "row_id",
        (col("index") + 1).alias("position"),
        "item",
        col("conditions").isNull().alias("is_filled"),
        *EPISODE_KEY,
    )


def encode_condition_indicators(episodes: DataFrame) -> DataFrame:
    """Encode each episode's raw conditions as sparse multi-hot indicators over the vocabulary."""
    items_df = episodes.withColumn("items", distinct_items(col("conditions")))
    return multi_hot_encode(items_df, EPISODE_KEY, "items")


def compute_condition_effects(episodes: DataFrame) -> DataFrame:
    """Compare the length of episodes with and without each condition, using raw condition names."""
    items_df = episodes.withColumn("items", distinct_items(col("conditions")))
    return compute_item_effects(items_df, "sessions", "items", MIN_COHORT_SIZE)


def get_top_condition_effects(effects_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the largest significant :func:`compute_condition_effects`, one row per cohort mean."""
    sort_key = struct(
        col("cohens_d").isNull().alias("is_undefined"),
        (-F.abs("cohens_d")).alias("smallness"),
        "item",
        "cohens_d",
        col("mean_without").alias("without"),
        col("mean_with").alias("with"),
    )
    sorted_df = (
        effects_df.filter("significant").select(sort_key.alias("effect")).sort("effect")
    )
    top_effects_df = sorted_df.limit(top_n).agg(
        sort_array(collect_list("effect")).alias("effects")
    )
    return (
        top_effects_df.select(posexplode("effects").alias("index", "effect"))
        .select((col("index") + 1).alias("position"), "effect.*")
        .unpivot(
            ["position", "item", "cohens_d"],
            ["without", "with"],
            "cohort",
            "mean_sessions",
        )
        .select("position", "cohort", "item", "mean_sessions", "cohens_d")
    )


def compute_list_item_effects(episodes: DataFrame) -> DataFrame:
    """Compute the effect of each condition, allergy, diagnosis and site, using normalized names."""
    normalized_df = episodes.withColumns(
        {name: normalized_items(col(name)) for name in LIST_COLUMNS}
    )
    items_df = normalized_df.unpivot("sessions", LIST_COLUMNS, "list_name", "items")
    return compute_item_effects(
        items_df, "sessions", "items", MIN_COHORT_SIZE, by=["list_name"]
    )


def compute_condition_effects_by_treatment(episodes: DataFrame) -> DataFrame:
    """Compute condition effects within each frequent treatment, to control for treatment mix."""
    items_df = episodes.withColumn("items", normalized_items(col("conditions")))
    effects_df = compute_item_effects(
        items_df, "sessions", "items", MIN_COHORT_SIZE, by=["treatment"]
    )
    return effects_df.filter(
        col("n_with") + col("n_without") > RARE_TREATMENT_THRESHOLD
    )


def compute_condition_pair_effects(episodes: DataFrame) -> DataFrame:
    """Compute the effect of each pair of co-occurring conditions."""
    items_df = episodes.withColumn("items", normalized_items(col("conditions")))
    return compute_item_pair_effects(items_df, "sessions", "items", MIN_COHORT_SIZE)
