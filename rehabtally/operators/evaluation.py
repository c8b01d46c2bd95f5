"""Model evaluation metrics and feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from rehabtally.operators.rank_tests import compute_cohort_effects
from rehabtally.operators.ranking import with_competition_rank
from rehabtally.operators.ridge import LinearModel


def compute_permutation_importance(
    model: LinearModel, holdout_df: DataFrame
) -> DataFrame:
    """Compute the expected error of a linear model when each feature is permuted across rows.

    Permuting a term c of the prediction raises the mean squared error by 2 * Cov(residual, c) +
    2 * Var(c), averaged over all permutations. This is computed exactly in one pass, without
    permuting any data.
    """
    residual = col("label") - col("prediction")
    mse = avg(residual * residual)
    feature_metrics = (
        struct(
            lit(feature).alias("feature"),
            sqrt(mse).alias("rmse"),
            sqrt(mse + 2 * covar_pop(residual + term, term)).alias("shuffled_rmse"),
        )
        for feature, term in model.terms().items()
    )
    wide = model.predict(holdout_df).agg(array(*feature_metrics).alias("inputs"))
    importance = col("shuffled_rmse") - col("rmse")
    importances = wide.select(inline("inputs")).withColumn("importance", importance)
    return with_competition_rank(importances, -col("importance"), "importance_rank")


def compute_regression_metrics(predictions: DataFrame, baseline: float) -> DataFrame:
    """Compute n, RMSE, MAE and the RMSE of a constant ``baseline`` prediction per split."""
    error = col("label") - col("prediction")
    return predictions.groupBy("split").agg(
        count("*").alias("n"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(F.pow(col("label") - baseline, 2))).alias("baseline_rmse"),
    )


def compute_classification_metrics(
    predictions: DataFrame, label_column: str
) -> DataFrame:
    """Compute n, the positive rate, the mean ``probability`` and the exact ROC AUC per split.

    The AUC is the fraction of correctly ordered (negative, positive) pairs, so it is derived from
    the Mann-Whitney U statistic.
    """
    positives = col("n_with").cast("double")
    negatives = col("n_without").cast("double")
    prob_sum = (
        zeroifnull("mean_with") * positives + zeroifnull("mean_without") * negatives
    )
    return compute_cohort_effects(
        predictions, ["probability"], label_column, by=["split"]
    ).select(
        "split",
        (col("n_with") + col("n_without")).alias("n"),
        (positives / (positives + negatives)).alias("positive_share"),
        (prob_sum / (positives + negatives)).alias("mean_probability"),
        (1 - try_divide("u", positives * negatives)).alias("roc_area"),
    )
