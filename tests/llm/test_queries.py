"""Tests for each query and pipeline stage on edge-case input tables."""

import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, lit

import corpus_pipeline
from rehabtally.llm import queries, sql
from rehabtally.sources.tables import read_table, write_table
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_texts, generate_text
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

ROW_PRESERVING_QUERIES = [
    queries.lm_scores,
    queries.language_labels,
    queries.quality_verdicts,
    queries.source_mixture,
    queries.exact_duplicates,
    queries.balanced_shards,
    queries.simhash_duplicates,
    queries.page_articles,
    queries.repeated_passages,
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "id row key rank size count score kept shard slot bucket fingerprint root copies".split()


def write_tables(spark, output_dir, rows):
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )
    write_table(docs, str(output_dir), "documents.parquet")
    pages = docs.withColumns(
        {"page_id": docs.doc_id, "url": docs.source, "html": docs.text}
    )
    write_table(pages, str(output_dir), "pages.parquet")
    return str(output_dir)


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus_dir(request, spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [*make_edge_case_texts(), *(generate_text(rng, 60) for _ in range(20))]
    rows = [
        (n, t, rng.choice(["aa", None]), rng.choice(["a", None]))
        for n, t in enumerate(texts)
    ]
    rows += [
        rows[-1],
        (None, generate_text(rng, 60), "aa", "b"),
        (None, None, None, None),
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows * (request.param == "odd")
    )


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_query_returns_one_row_per_input_row(spark, corpus_dir, query):
    result = query(spark, corpus_dir)
    assert len(set(result.columns)) == len(result.columns)
    input_id_counts = Counter(
        row[0] for row in read_table(spark, corpus_dir, "documents").collect()
    )
    rows = result.collect()
    assert Counter(row[0] for row in rows) == input_id_counts
    assert not any("extra" in tuple(row) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_subset_of_input_rows(spark, corpus_dir, name, stage):
    docs = read_table(spark, corpus_dir, "documents")
    result = stage(spark, docs, corpus_dir)
    input_rows = docs.collect()
    output_rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert set(output_rows) <= set(input_rows) and bool(output_rows) == bool(input_rows)
    if name.endswith("dedup"):
        assert len({row.text for row in output_rows}) == len(output_rows)


def test_batching_preserves_total_text_length(spark, corpus_dir):
    total_chars = F.sum(length("text"))
    actual_df = queries.length_batches(spark, corpus_dir).agg(total_chars)
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        read_table(spark, corpus_dir, "documents").agg(total_chars)
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_text(rng, 2000) for _ in range(12)]
    rows = [(n, text, "aa", "b" if n < 4 else "a") for n, text in enumerate(texts)]
    texts_to_drop = [
        "too short",
        texts[0].replace(" ", "### "),
        texts[1] + " ",
        texts[2] + " ta",
    ]
    rows += [
        (100 + n, text, "aa", "b") for n, text in enumerate([*texts_to_drop, texts[3]])
    ]
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    id_counts = Counter(row.doc_id for row in packed_df.collect())
    assert [id_counts[n] for n in range(4)] == [2] * 4
    assert sorted(id_counts[n] for n in range(4, 12)) == [0] * 4 + [1] * 4
    assert max(id_counts) < 100


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.exact_duplicates, sql.EXACT_DUPLICATES, id="exact duplicates"
        ),
        pytest.param(queries.lm_scores, sql.UNIGRAM_SCORES, id="unigram scores"),
        pytest.param(queries.quality_verdicts, sql.TEXT_COUNTS, id="text counts"),
    ],
)
def test_results_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, medium_dir).select(expected.column_names), expected)


def test_perplexity_filter_agrees_with_held_out_quality_labels(spark, medium_dir):
    predictions = queries.quality_verdicts(spark, medium_dir).filter(
        ~col("base_failed")
    )
    labeled_df = predictions.join(read_table(spark, medium_dir, "labels"), "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
