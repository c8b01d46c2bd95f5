"""Test statistical operators against worked examples and brute-force implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from rehabtally.operators import distribution, rank_tests
from rehabtally.operators.additive import fit_additive_effects
from rehabtally.operators.correlation import rank_correlations
from rehabtally.operators.itemsets import multi_hot_encode, with_indicator_columns
from rehabtally.operators.ranking import with_midranks
from rehabtally.operators.tally import FrequencyTable
from rehabtally.operators.trimming import trim_outliers
from rehabtally.plans import associations, charts
from rehabtally.queries.lengths import additive_effects_fit
from tests.support import make_df, collect_sorted_tuples

TEAMS = {"a": [1, 2, 2, 5], "b": [2, 4, 5, 7], "c": [5, 8, 9, 30]}


@pytest.fixture
def worked(spark):
    pairs = [(team, float(y)) for team, values in TEAMS.items() for y in values]
    return make_df(
        spark,
        "id int, team string, y double",
        [(i, *p) for i, p in enumerate(pairs, 1)],
    )


def approx_six_places(expected):
    return approx(expected, abs=1e-6)


def brute_force_effect(control, exposed):
    """Compute the Mann-Whitney U, its p-value and Cohen's d by brute force."""
    n = len(control) + len(exposed)
    n_pairs = len(control) * len(exposed)
    u = sum((a > b) + (a == b) / 2 for a in control for b in exposed)
    tie_term = sum(t**3 - t for t in Counter(control + exposed).values())
    z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(
        n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    pooled_var = (np.var(control) * len(control) + np.var(exposed) * len(exposed)) / (
        n - 2
    )
    return (
        u,
        min(1, math.erfc(z / 2**0.5)),
        (np.mean(exposed) - np.mean(control)) / pooled_var**0.5,
    )


def test_summary_statistics_match_worked_example(worked, either_scale):
    freq_table = FrequencyTable.of(worked, "y")
    summary = tuple(distribution.describe(freq_table).first())
    assert summary == approx_six_places((12, 6.666667, 7.773303, 1, 2, 5, 7.25, 30))
    assert distribution.box_plot_stats(freq_table).first() == (12, 2, 5, 7.25, 1, 9, 1)
    assert collect_sorted_tuples(
        distribution.compute_histogram(freq_table, 3), "bin", "n"
    ) == [(0, 11), (1, 0), (2, 1)]
    assert dict(
        collect_sorted_tuples(distribution.density(freq_table, 30), "x", "density")
    )[5] == approx_six_places(0.067220)


def test_rank_tests_and_correlations_match_worked_example(worked, either_scale):
    kruskal_result = rank_tests.kruskal_wallis(worked, "y", "team").first()
    assert tuple(kruskal_result) == approx_six_places(
        (12, 3, 6.805755, 0.033277, 0.436887)
    )
    flagged_df = worked.withColumn("flag", col("team") == "c")
    effect = rank_tests.compute_cohort_effects(flagged_df, ["y"], "flag").first()
    assert (effect.u, effect.p, effect.cohens_d) == approx_six_places(
        (2, 0.020039, 1.458951)
    )
    correlation = rank_correlations(worked, [("id", "y")]).first()
    assert (correlation.r, correlation.rho) == approx_six_places((0.713597, 0.929171))


def test_any_deviation_is_an_outlier_when_iqr_is_zero(spark):
    df = make_df(spark, "id int, y int", enumerate([15, 15, 15, 15, 16, None]))
    assert collect_sorted_tuples(
        distribution.find_outliers(df, ["y"], keep=["id"])
    ) == [("y", 4, 16, 15, 15)]


def test_constant_sessions_yield_histogram_but_no_kde_or_test_statistics(spark):
    rows = [(7.0, 0.1 * (i % 3), f"department {i % 2}") for i in range(9)]
    episodes = make_df(
        spark, "sessions double, minutes double, department string", rows
    )
    length_counts = charts.count_episodes_by_length(episodes)
    non_empty_bins = charts.compute_sessions_histogram(length_counts).filter("n > 0")
    assert collect_sorted_tuples(non_empty_bins, "bin", "bin_low") == [(15, 7)]
    assert charts.compute_sessions_kde_curve(length_counts).isEmpty()
    assert collect_sorted_tuples(
        charts.compute_sessions_value_share(length_counts)
    ) == [(7, 9, 1, False), (15, 0, 0, True)]
    assert collect_sorted_tuples(
        associations.compute_department_kruskal_wallis(episodes)
    ) == [(9, 2, None, None, None)]
    assert collect_sorted_tuples(
        associations.compute_minutes_sessions_pearson(episodes)
    ) == [(9, None, None)]


def test_two_point_correlation_is_perfect_but_not_significant(spark):
    rows = [(1.0, 9.0), (2.0, 3.0), (5.0, None)]
    episodes = make_df(spark, "sessions double, minutes double", rows)
    assert collect_sorted_tuples(
        associations.compute_minutes_sessions_pearson(episodes)
    ) == [(2, -1, 1)]
    assert collect_sorted_tuples(
        associations.compute_minutes_sessions_spearman(episodes)
    ) == [(2, -1, None)]


def test_midranks_match_pandas(spark, either_scale):
    rng = random.Random(1)
    rows = [
        (i, rng.choice("ab"), rng.choice([None, 15.0, rng.random()]))
        for i in range(200)
    ]
    df = make_df(spark, "id int, team string, y double", rows)
    ranked_pdf = with_midranks(df, ["y"], by=["team"]).toPandas()
    assert len(ranked_pdf) == len(rows)
    np.testing.assert_array_equal(
        ranked_pdf["y_rank"], ranked_pdf.groupby("team")["y"].rank()
    )


@pytest.fixture
def baskets():
    rng = random.Random(2)
    return [
        (float(rng.randrange(6)), rng.sample("abcdef", rng.randrange(5)))
        for _ in range(80)
    ]


def test_item_and_pair_effects_match_brute_force(spark, baskets, either_scale):
    baskets += [(3.0, ["five", "a"])] * 5 + [(float(y), ["six", "a"]) for y in range(6)]
    df = make_df(spark, "y double, items array<string>", [*baskets, (1.0, None)])
    baskets.append((1.0, []))
    vocabulary = sorted({item for _, items in baskets for item in items})
    for size, operator in (
        (1, rank_tests.compute_item_effects),
        (2, rank_tests.compute_item_pair_effects),
    ):
        effects = operator(df, "y", "items", min_rows=6).collect()
        actual = {row[:size]: (row.u, row.p, row.cohens_d) for row in effects}
        expected = {}
        for itemset in combinations(vocabulary, size):
            exposed = [y for y, items in baskets if set(itemset) <= set(items)]
            control = [y for y, items in baskets if not set(itemset) <= set(items)]
            if len(exposed) >= 6:
                expected[itemset] = approx(brute_force_effect(control, exposed))
        assert actual == expected


def test_level_pairs_match_brute_force(worked, either_scale):
    effects = rank_tests.compute_level_pair_effects(
        worked, "y", "team", min_rows=4
    ).collect()
    assert {r[:2]: (r.u, r.p, r.cohens_d) for r in effects} == {
        (a, b): approx(brute_force_effect(TEAMS[a], TEAMS[b]))
        for a, b in combinations(TEAMS, 2)
    }


def test_undefined_effects_are_null(spark):
    rows = [(0.1, ["all", "low"])] * 7 + [(0.7, ["all"])] * 3
    df = make_df(spark, "y double, items array<string>", rows)
    all_effect, low_effect = (
        rank_tests.compute_item_effects(df, "y", "items", 6).sort("item").collect()
    )
    assert all_effect[2:] == (0, approx(0.28), None, 0, None, None, False)
    assert (low_effect.u, low_effect.cohens_d, low_effect.significant) == (
        21,
        None,
        True,
    )


def test_indicators_in_sparse_and_wide_form(spark, either_scale):
    df = make_df(
        spark, "id int, items array<string>", [(1, ["b", " a"]), (2, []), (3, ["a"])]
    )
    assert collect_sorted_tuples(multi_hot_encode(df, ["id"], "items")) == [
        (1, [" a", "b"], [0, 2], 3),
        (2, [], [], 3),
        (3, ["a"], [1], 3),
    ]
    wide_df = with_indicator_columns(df, "items", ["a", "b"])
    assert collect_sorted_tuples(wide_df, "id", "a", "b") == [
        (1, 0, 1),
        (2, 0, 0),
        (3, 1, 0),
    ]


def test_trimming_iterates_until_no_outliers_remain(spark, either_scale):
    teams = {
        "tail": [9, 10, 11] * 10 + [30, 200, 5000],
        "spike": [5] * 20 + [6],
        "flat": [2] * 12,
    }
    rows = [(team, y) for team, values in teams.items() for y in values]
    freq_table = FrequencyTable.of(
        make_df(spark, "team string, y int", rows), "y", by=["team"]
    )
    summary_df = trim_outliers(freq_table, 3).summarize(
        n=F.sum("n"), passes=F.max("passes")
    )
    assert collect_sorted_tuples(summary_df) == [
        ("flat", 12, 0),
        ("spike", 20, 1),
        ("tail", 30, 3),
    ]


def assert_least_squares(fit: pd.DataFrame):
    first_factor, second_factor, n, mean, fitted, first_effect, second_effect = (
        fit[name] for name in fit
    )
    design = np.hstack(
        [pd.get_dummies(first_factor), pd.get_dummies(second_factor)]
    ).astype(float)
    weights = np.sqrt(n.to_numpy())
    solution, *_ = np.linalg.lstsq(design * weights[:, None], mean * weights)
    np.testing.assert_allclose(fitted, design @ solution, atol=1e-6)
    np.testing.assert_allclose(fitted, first_effect + second_effect, atol=1e-9)
    assert second_effect @ n == approx(0, abs=1e-6)
    assert first_effect.groupby(first_factor).nunique().max() == 1
    assert second_effect.groupby(second_factor).nunique().max() == 1


def test_additive_effects_handle_disconnected_levels(spark, either_scale):
    rng = random.Random(3)
    rows = [
        (f"t{rng.randrange(9)}", f"d{rng.randrange(4)}", rng.random() * 30)
        for _ in range(90)
    ]
    rows += [
        ("alone", "island", 4.0),
        ("u", "left", 1.0),
        ("u", "right", 8.0),
        ("u", None, 2.0),
    ]
    df = make_df(spark, "kind string, place string, y double", rows)
    assert_least_squares(fit_additive_effects(df, "y", "kind", "place").toPandas())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_department_effects_match_least_squares_fit(spark, request, folder):
    assert_least_squares(
        additive_effects_fit(spark, request.getfixturevalue(folder)).toPandas()
    )


def test_additive_effects_are_empty_for_empty_input(spark, empty_dir):
    assert additive_effects_fit(spark, empty_dir).isEmpty()
