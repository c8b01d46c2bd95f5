"""Evaluate the models on held-out courses."""

import numpy as np
import pytest
from pytest import approx

from rehabtally.cli import main
from rehabtally.plans.modelling import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from rehabtally.queries import features
from rehabtally.schema import COURSE_KEY
from rehabtally.sources.tables import read_published
from tests import odd_tables
from tests.support import assert_same_rows, run_duckdb_query

KEY_COLUMNS = list(COURSE_KEY)


@pytest.fixture(scope="module")
def courses(spark, medium_dir):
    return spark.createDataFrame(run_duckdb_query("collapse_courses", medium_dir))


def assert_beats_mean_baseline(spark, predictions_df, data_dir, output):
    labels_df = predictions_df.select(*KEY_COLUMNS, "label", "split")
    assert_same_rows(labels_df, run_duckdb_query("train_test_split", data_dir))
    splits = dict(list(predictions_df.toPandas().groupby("split")))
    test_pdf = splits["test"]
    rmse = np.sqrt(np.mean((test_pdf.label - test_pdf.prediction).to_numpy() ** 2))
    baseline_rmse = np.sqrt(
        np.mean((test_pdf.label - splits["train"].label.mean()) ** 2)
    )
    assert rmse <= 0.9 * baseline_rmse
    published_metrics = (
        read_published(spark, output, "errors").filter("split = 'test'").first()
    )
    assert (published_metrics.rmse, published_metrics.baseline_rmse) == approx(
        (rmse, baseline_rmse)
    )


def test_forecast_covers_all_edge_case_referrals(spark, odd_dir, output, tmp_path):
    model_dir = str(tmp_path / "forecaster")
    main(["train", f"{odd_dir}/visits.parquet", model_dir])
    main(["forecast", f"{odd_dir}/referrals.parquet", output, "--using", model_dir])
    forecast = read_published(spark, output, "forecast").sort("referral_id").collect()
    predictions_by_inputs = {}
    for row, referral in zip(forecast, odd_tables.make_referrals(), strict=True):
        assert 0 <= row.predicted_sessions < np.inf
        inputs = repr(referral | {"referral_id": None})
        assert (
            predictions_by_inputs.setdefault(inputs, row.predicted_sessions)
            == row.predicted_sessions
        )


@pytest.mark.parametrize(
    "query",
    [
        features.sessions_linear_model,
        features.sessions_tree_model,
        features.standard_course_classifier,
    ],
)
def test_scores_are_finite_for_all_edge_case_courses(spark, odd_dir, query):
    scores = [row[-1] for row in query(spark, odd_dir).collect()]
    assert (
        np.isfinite(scores).sum()
        == run_duckdb_query("train_test_split", odd_dir).num_rows
    )


def test_treatment_has_highest_feature_importance_for_session_count(spark, medium_dir):
    ranked_df = features.sessions_feature_importance(spark, medium_dir).sort(
        "importance_rank"
    )
    feature_names = [row.feature for row in ranked_df.collect()]
    assert sorted(feature_names) == sorted((*NUMERIC_INPUTS, *CATEGORICAL_INPUTS))
    assert feature_names[0] == "treatment_label"
