"""Test that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from rehabtally.operators.sketches import approx_frequent
from rehabtally.queries import continuous, lengths, records
from tests.support import run_duckdb_query, collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_values_by_event_type(data_dir):
    events_pdf = pd.read_parquet(f"{data_dir}/events.parquet")
    finite_pdf = events_pdf[np.isfinite(events_pdf["value"])]
    return {
        name: group["value"].to_numpy()
        for name, group in finite_pdf.groupby("event_type")
    }


def assert_quantile(estimate, values, p, error):
    assert (values < estimate).sum() <= (p + error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - error) * len(values) - 1


def test_approx_distinct_counts(spark, data_dir):
    visits_pdf = pd.read_parquet(f"{data_dir}/visits.parquet").drop(columns="row_id")
    estimates = records.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(visits_pdf)
    for name, non_null_count, distinct_count in estimates:
        assert non_null_count == visits_pdf[name].count()
        assert distinct_count == pytest.approx(visits_pdf[name].nunique(), rel=0.05)


def test_approx_frequent_values(spark, data_dir):
    cleaned_table = run_duckdb_query("clean_visits", data_dir)
    estimates = records.approx_frequent_values(spark, data_dir).collect()
    for name in ("patient_id", "treatment", "diagnoses", "sites", "conditions"):
        counts = cleaned_table[name].cast("string").to_pandas().value_counts()
        error = 0.001 * counts.sum()
        column_estimates = [row for row in estimates if row.column_name == name]
        assert {row.value for row in column_estimates} >= set(
            counts.index[counts >= 2 * error]
        )
        for row in column_estimates:
            assert counts[row.value] >= error
            assert abs(row.approx_count - counts[row.value]) <= error
            assert row.n_filled == counts.sum()


def test_approx_frequent_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    value_expr = (
        "CASE WHEN id % 400 = 0 THEN '' WHEN id % 400 > 100 THEN string(id) END AS text"
    )
    frequent_df = approx_frequent(
        spark.range(400_000).selectExpr(value_expr), ["text"], min_share=0.0015
    )
    assert collect_sorted_tuples(frequent_df, "value", "approx_count") == [
        ("", pytest.approx(1000, abs=100))
    ]


def test_approx_treatment_quartiles(spark, data_dir):
    treatments = (
        run_duckdb_query("collapse_episodes", data_dir).to_pandas().groupby("treatment")
    )
    estimates = lengths.approx_treatment_quartiles(spark, data_dir).collect()
    assert len(estimates) == 3 * (treatments.size() > 10).sum()
    for row in estimates:
        values = treatments.get_group(row.treatment)[row.column_name].dropna()
        assert row.n == len(values)
        if values.empty:
            assert set(row[3:]) == {None}
            continue
        assert (row.min, row.max) == (values.min(), values.max())
        assert list(row[3:]) == sorted(row[3:])
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_quantile(estimate, values, p, error=0.01)


def test_approx_outlier_rate(spark, data_dir):
    groups = read_values_by_event_type(data_dir)
    estimates = continuous.approx_outlier_rate(spark, data_dir).collect()
    assert sorted(row.event_type for row in estimates) == sorted(groups)
    for row in estimates:
        values = groups[row.event_type]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_quantile(row.q1, values, 0.25, error=0.001)
        assert_quantile(row.q3, values, 0.75, error=0.001)
        is_outlier = (values < row.q1 - iqr_margin - 1e-9) | (
            values > row.q3 + iqr_margin + 1e-9
        )
        assert (row.n, row.n_outliers) == (len(values), is_outlier.sum())
        assert row.percent == pytest.approx(100 * is_outlier.mean())


def test_approx_density_curves(spark, data_dir):
    groups = {
        name: v
        for name, v in read_values_by_event_type(data_dir).items()
        if v.min() < v.max()
    }
    curves_pdf = (
        continuous.approx_density_curves(spark, data_dir)
        .toPandas()
        .sort_values("point")
    )
    assert set(curves_pdf["event_type"]) == set(groups)
    for name, curve in curves_pdf.groupby("event_type"):
        values = groups[name]
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve["x"], grid, atol=1e-9)
        np.testing.assert_allclose(
            curve["density"], exact_density, atol=0.002 * exact_density.max()
        )
