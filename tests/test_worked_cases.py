"""Test analyses against hand-computed or brute-force results on synthetic records."""

import math
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_contains, lit
from pytest import approx

from rehabtally.operators.contingency import cramers_v
from rehabtally.operators.misspellings import suggest_spellings
from rehabtally.operators.rank_tests import (
    compute_cohort_effects,
    compute_item_effects,
    with_fdr_significance,
)
from rehabtally.plans import anomalies, charts, conditions, groups, modelling
from rehabtally.queries import features, records, reports
from rehabtally.schema import MEASURES
from tests.support import make_df, collect_sorted_tuples


def test_anomaly_thresholds_are_exclusive(spark):
    sessions_by_treatment = {
        # Mean 10 and standard deviation 1, so 13 and 7 have an absolute z-score of exactly 3.
        "z of 3": [10] * 17 + [13, 7],
        "z over 3": [10] * 18 + [13, 7],
        # Mean 10, so 20 is exactly twice the mean.
        "ratio of 2": [20, 20, 0, 0] + [10] * 7,
        "ratio over 2": [21, 19, 0, 0] + [10] * 7,
        "ten episodes": [100] + [1] * 9,
    }
    rows = [
        (1, name, float(n))
        for name, values in sessions_by_treatment.items()
        for n in values
    ]
    episodes = make_df(
        spark, "patient_id long, treatment string, sessions double", rows
    )
    episodes = episodes.withColumns(dict.fromkeys(MEASURES, lit(1.0)))
    anomalies_df = anomalies.find_treatment_anomalies(
        episodes, anomalies.compute_treatment_stats(episodes)
    )
    expected = [("ratio over 2", 21), ("z over 3", 7), ("z over 3", 13)]
    assert collect_sorted_tuples(anomalies_df, "treatment", "sessions") == expected


def test_top_effects_break_ties_by_name_and_sort_nulls_last(spark):
    effect_sizes = {
        "b": -0.5,
        "a": 0.5,
        "f": None,
        "e": None,
        "c": 0.1,
        "d": -0.9,
        "chance": 2.0,
    }
    rows = [(item, d, 10.0, 12.0, item != "chance") for item, d in effect_sizes.items()]
    mean_fields = "mean_without double, mean_with double"
    schema = f"item string, cohens_d double, {mean_fields}, significant boolean"
    top_df = conditions.get_top_condition_effects(make_df(spark, schema, rows))
    assert collect_sorted_tuples(
        top_df.filter("cohort = 'with'"), "position", "item"
    ) == list(enumerate("dabce", 1))
    assert set(collect_sorted_tuples(top_df, "cohort", "mean_sessions")) == {
        ("without", 10),
        ("with", 12),
    }


def test_fdr_step_up_marks_all_smaller_p_values_as_discoveries(spark):
    # With five tests the thresholds are 0.01 to 0.05. The second p-value exceeds its own; the third does not.
    p_values_df = make_df(
        spark, "p double", zip([0.005, 0.025, 0.029, 0.045, 0.9, None])
    )
    discoveries_df = with_fdr_significance(p_values_df).filter("is_discovery")
    assert collect_sorted_tuples(discoveries_df, "p") == [(0.005,), (0.025,), (0.029,)]


def test_train_and_test_splits_share_no_patients(spark):
    courses = spark.range(200).selectExpr(
        "id % 23 AS patient_id", "string(id) AS treatment"
    )
    splits = collect_sorted_tuples(
        modelling.with_patient_split(courses).select("patient_id", "split").distinct()
    )
    assert len(splits) == 23 and [split for _, split in splits].count("test") == 5


def test_sites_are_trimmed_counted_per_occurrence_and_ranked(spark):
    rows = [(10.0, "Diz, Diz"), (40.0, "Diz,"), (20.0, None)]
    summary_df = groups.summarize_sites(
        make_df(spark, "sessions double, sites string", rows)
    )
    expected = [("", 1, 40, 3), ("Bilinmiyor", 1, 20, 1), ("Diz", 3, 20, 1)]
    assert (
        collect_sorted_tuples(summary_df, "site", "n", "mean_sessions", "mean_rank")
        == expected
    )


def test_nationality_comparison_requires_non_null_sessions_in_both_groups(spark):
    rows = [("a", "Türkiye", 10.0)] * 2 + [("a", "Türkiye", 40.0), ("a", "Libya", 5.0)]
    rows += [
        ("a", "Peru", 99.0),
        ("a", None, 99.0),
        ("b", "Türkiye", 1.0),
        ("b", "Tokelau", None),
    ]
    cleaned_df = make_df(
        spark, "treatment string, nationality string, sessions double", rows
    )
    assert collect_sorted_tuples(groups.compare_nationality_groups(cleaned_df)) == [
        ("a", 3, 1, 20, 5)
    ]


def test_violin_density_for_two_value_and_single_value_groups(spark):
    episodes = make_df(
        spark, "condition_count double, sessions double", [(0, 10), (0, 12), (1, 7)]
    )
    *curve, single_point = (
        charts.compute_violin_density(episodes)
        .sort("condition_count", "point")
        .collect()
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    kernel_sum = math.exp(-2) + math.exp(-((2 + 2 / bandwidth) ** 2) / 2)
    assert (len(curve), curve[0].x, curve[-1].x) == approx(
        (100, 10 - 2 * bandwidth, 12 + 2 * bandwidth)
    )
    assert curve[0].density == approx(
        kernel_sum / (2 * bandwidth * math.sqrt(2 * math.pi))
    )
    assert (curve[0].q1, curve[0].median, single_point.x, single_point.density) == (
        10.5,
        11,
        7,
        None,
    )


def test_extreme_value_in_one_cohort_preserves_precision_of_other_mean(
    spark, either_scale
):
    rows = [(1e20, ["a"]), (15.0, ["a", "b"]), (15.0, []), (16.0, None), (17.0, [])]
    df = make_df(spark, "sessions double, items array<string>", rows)
    means_by_item = collect_sorted_tuples(
        compute_item_effects(df, "sessions", "items", 1), "item", "mean_without"
    )
    assert means_by_item == [("a", 16), ("b", 2.5e19)]
    flagged_df = df.withColumn("flag", array_contains("items", "a"))
    assert (
        compute_cohort_effects(flagged_df, ["sessions"], "flag").first().mean_without
        == 16
    )


def test_cramers_v_matches_full_contingency_table(spark, either_scale):
    rng = random.Random(1)
    rows = [
        (a, rng.choice([a, a, "", "z"]), "same") for a in rng.choices("abcd", k=200)
    ]
    df = make_df(spark, "a string, b string, c string", rows)
    dependent, constant, _ = collect_sorted_tuples(cramers_v(df, ["a", "b", "c"]))
    observed = pd.crosstab(*np.array(rows).T[:2]).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 200
    chi2 = ((observed - expected) ** 2 / expected).sum()
    v = math.sqrt((chi2 * 199 / 200 - 3 * 5) / (3 * 196))
    assert dependent == ("a", "b", 200, 4, 6, approx(chi2), approx(v))
    assert constant == ("a", "c", 200, 4, 1, approx(0), None)
    assert collect_sorted_tuples(cramers_v(df.limit(0), ["a", "b"])) == [
        ("a", "b", 0, 0, 0, None, None)
    ]


def test_suggested_spellings_match_brute_force(spark, either_scale):
    rng = random.Random(2)
    names = ("".join(rng.choices("ab1😀:", k=rng.randint(0, 5))) for _ in range(300))
    counts = {name: rng.randint(1, 30) for name in names}

    def are_neighbours(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            is_one_edit = sum(x != y for x, y in zip(a, b)) == 1
        else:
            is_one_edit = any(
                long[:i] + long[i + 1 :] == short for i in range(len(long))
            )
        return is_one_edit and re.findall("[0-9]+", a) == re.findall("[0-9]+", b)

    def resolve_spelling(name):
        more_frequent = (other for other in counts if counts[other] > counts[name])
        candidates = [
            (-counts[other], other)
            for other in more_frequent
            if are_neighbours(name, other)
        ]
        return resolve_spelling(min(candidates)[1]) if candidates else name

    suggestions = {name: resolve_spelling(name) for name in counts}
    merged_counts = {
        target: sum(counts[name] for name in suggestions if suggestions[name] == target)
        for target in suggestions.values()
    }
    expected = sorted(
        (name, counts[name], target, merged_counts[target])
        for name, target in suggestions.items()
    )
    df = make_df(spark, "name string, n long", counts.items())
    assert collect_sorted_tuples(suggest_spellings(df)) == expected


@pytest.mark.parametrize(
    "query",
    [
        records.romanized_episodes,
        reports.collapse_extra_columns,
        features.sessions_cross_validation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
