import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from rehabtally.llm.bloom import BloomFilter, bloom_anti_join
from rehabtally.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.support import make_df, collect_sorted_tuples

ROWS = [
    (1, "a b"),
    (2, "a \t\n b"),
    (3, "a\x0bb"),
    (4, "a b"),
    (5, "a b "),
    (6, None),
    (7, ""),
    (8, "twice"),
    (8, "twice"),
    (None, "a b"),
    (None, "nameless"),
]


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_marks_and_drops_exact_duplicates(spark, either_scale, filter_bytes):
    docs = make_df(spark, "doc_id long, text string", ROWS)
    assert [
        row[:4]
        for row in collect_sorted_tuples(
            mark_duplicates(docs, max_filter_bytes=filter_bytes)
        )
    ] == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]
    deduped_rows = collect_sorted_tuples(
        drop_duplicates(docs, max_filter_bytes=filter_bytes)
    )
    assert deduped_rows == [ROWS[n] for n in (10, 0, 3, 4, 5, 7)]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(60_000).select(
        expr("IF(id < 20000, id % 4000, id)").alias("value")
    )
    hash_col = xxhash64("value")
    candidates_df, unique_df = BloomFilter.of_repeats(df, hash_col).split(df, hash_col)
    assert candidates_df.filter("value < 4000").count() == 20_000
    assert unique_df.count() == 60_000 - candidates_df.count() > 39_600
    plan = unique_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs = spark.range(9000).select(
        col("id").alias("doc_id"), expr("string(id % 7000) text")
    )
    deduped_df = drop_duplicates(docs, max_filter_bytes=128)
    assert collect_sorted_tuples(deduped_df.agg(count("*"), F.max("doc_id"))) == [
        (7000, 6999)
    ]


def test_bloom_anti_join_removes_matching_keys(spark):
    unmatched_df = bloom_anti_join(
        spark.range(3000), col("id"), spark.range(0, 3000, 3)
    )
    assert collect_sorted_tuples(unmatched_df) == [(n,) for n in range(3000) if n % 3]
