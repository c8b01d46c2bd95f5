from rehabtally.operators.collapse import (
    collapse,
    keep_first_per_value,
    keep_first,
    mode_stats,
)
from rehabtally.plans.grains import clean_records, to_courses, to_episodes
from rehabtally.schema import VISIT_SCHEMA
from tests.support import make_df, collect_sorted_tuples


def test_collapse_aggregates_columns_independently_by_type(spark):
    rows = [
        (1, 1, None, "b"),
        (1, 2, None, "a"),
        (1, None, "y", "c"),
        (1, 6, None, None),
        (2, None, None, None),
        (None, 9, "z", "z"),
    ]
    df = make_df(spark, "key int, number int, first string, second string", rows)
    assert collect_sorted_tuples(collapse(df, ["key"], count_as="n")) == [
        (1, 4, 3.0, "y", "a"),
        (2, 1, None, None, None),
    ]


def test_collapse_breaks_mode_ties_by_smallest_code_point(spark):
    texts = ["\U0001f600", "\N{REPLACEMENT CHARACTER}"]
    df = make_df(spark, "key int, text string", [(1, text) for text in texts])
    assert collect_sorted_tuples(collapse(df, ["key"])) == [(1, texts[1])]


def test_episodes_group_by_session_count_and_courses_average_it(spark):
    rows = [
        {
            "row_id": row_id,
            "patient_id": 1,
            "treatment": treatment,
            "sessions_text": sessions,
        }
        for row_id, (treatment, sessions) in enumerate(
            [("Diz", "10"), ("SOL DİZ", "10 Seans"), ("diz", "16"), ("Diz ", None)]
        )
    ]
    cleaned_df = clean_records(make_df(spark, VISIT_SCHEMA, rows))
    assert collect_sorted_tuples(to_episodes(cleaned_df), "treatment", "sessions") == [
        ("diz", 10),
        ("diz", 16),
    ]
    assert collect_sorted_tuples(to_courses(cleaned_df), "treatment", "sessions") == [
        ("diz", 12)
    ]


def test_mode_stats_counts_nulls_as_rows_but_not_as_values(spark):
    rows = [(1, "b"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, None)]
    df = make_df(spark, "key int, text string", rows)
    assert collect_sorted_tuples(mode_stats(df, ["key"], "text")) == [
        (1, 6, 2, "b", 2, 1),
        (2, 1, 0, None, 0, 0),
    ]


def test_keep_first_treats_nulls_as_equal(spark):
    rows = [(5, None, "late"), (2, None, "early"), (9, "", None)]
    df = make_df(spark, "id int, text string, note string", rows)
    deduped_df = keep_first(df, ["text"], "id", count_as="copies")
    assert collect_sorted_tuples(deduped_df) == [
        (2, None, "early", 2),
        (9, "", None, 1),
    ]


def test_keep_first_per_value_drops_groups_below_min_distinct(spark, either_scale):
    rows = [
        (1, 1, "a"),
        (2, 1, "a"),
        (3, 1, None),
        (4, 2, None),
        (5, 3, "a"),
        (6, 3, "b"),
    ]
    df = make_df(spark, "id int, key int, text string", rows)
    for min_distinct, expected_ids in ((1, [1, 3, 5, 6]), (2, [5, 6])):
        deduped_df = keep_first_per_value(df, ["key"], "text", "id", min_distinct)
        assert [row[0] for row in collect_sorted_tuples(deduped_df)] == expected_ids
