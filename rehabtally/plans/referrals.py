"""Feature encoding and drift checks for referrals (new courses with no planned session count)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rehabtally.operators.collapse import mode_stats
from rehabtally.operators.encoding import FeatureEncoder
from rehabtally.operators.rank_tests import compute_cohort_effects, effect_columns
from rehabtally.operators.reshape import fill_missing_keys
from rehabtally.plans.grains import clean_records
from rehabtally.plans.modelling import (
    NUMERIC_INPUTS,
    normalize_text_inputs,
    with_short_slot_names,
)


def build_referral_inputs(referrals: DataFrame) -> DataFrame:
    """Build the model inputs for each referral. Stateless and row-wise, so it works on streams."""
    return normalize_text_inputs(clean_records(referrals)).withColumn(
        "treatment_label", col("treatment")
    )


def encode_referrals(referrals: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Return scaled numeric inputs, category slots and the ``features`` vector per referral_id."""
    inputs = build_referral_inputs(referrals).select("referral_id", *encoder.features)
    encoded = encoder.transform(inputs).withColumn("features", encoder.vector())
    return with_short_slot_names(encoded.drop(*encoder.features))


def count_unseen_categories(referrals: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Count referrals with out-of-vocabulary values (encoded as zeros) for each feature."""
    features = [block.feature for block in encoder.blocks]
    inputs = encoder.fill(build_referral_inputs(referrals)).select(
        "referral_id", *encoder.features
    )
    unseen_exprs = (when(col(f"{c}_slot").isNull(), col(c)).alias(c) for c in features)
    unpivoted = encoder.transform(inputs).unpivot(
        [], list(unseen_exprs), "feature", "category"
    )
    # An empty vocabulary has no fill value, so nulls also count as unseen.
    has_empty_vocab = col("feature").isin(
        [block.feature for block in encoder.blocks if not block.width]
    )
    n_unseen = when(has_empty_vocab, col("n_rows")).otherwise(
        col("n_usual") + col("n_other")
    )
    counts = mode_stats(unpivoted, ["feature"], "category").select(
        "feature",
        col("n_rows").alias("n_referrals"),
        n_unseen.alias("n_unseen"),
        col("n_values").alias("n_unseen_values"),
        col("usual_value").alias("top_unseen"),
    )
    return fill_missing_keys(
        counts, "feature", features, ["n_referrals", "n_unseen", "n_unseen_values"]
    )


def detect_numeric_drift(training: DataFrame, referrals: DataFrame) -> DataFrame:
    """Test each numeric input for drift between the training courses and the referrals."""
    training_inputs = training.select(*NUMERIC_INPUTS, lit(False).alias("is_new"))
    referral_inputs = clean_records(referrals).select(
        *NUMERIC_INPUTS, lit(True).alias("is_new")
    )
    effects = compute_cohort_effects(
        training_inputs.unionByName(referral_inputs), NUMERIC_INPUTS, "is_new"
    )
    return (
        fill_missing_keys(
            effects, "column_name", NUMERIC_INPUTS, zeros=["n_with", "n_without", "u"]
        )
        .fillna(False, "significant")
        .select(
            col("column_name").alias("feature"),
            *effect_columns(without="old", with_="new"),
        )
    )
