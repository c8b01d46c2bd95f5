import itertools
import random
from collections import Counter
from os.path import commonprefix
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rehabtally.llm import suffix_dedup
from rehabtally.llm.anchors import Windows
from rehabtally.llm.suffix_dedup import remove_repeats
from rehabtally.llm.suffix_sort import SortedStrings
from rehabtally.session import checkpoint
from tests.llm.corpora import make_documents_df, make_edge_case_texts, generate_text


def assert_equals_brute_force(spark, texts, length, **options):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    rows = (
        remove_repeats(make_documents_df(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, encoded, strict=True):
        keep_mask = [True] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = [False] * length
        boundaries = [
            i
            for i, (a, b) in enumerate(itertools.pairwise([True, *keep_mask, True]))
            if a != b
        ]
        assert [offset for span in row.spans for offset in span] == boundaries
        assert (row.n_bytes, row.remaining) == (
            len(text),
            bytes(itertools.compress(text, keep_mask)),
        )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefgh"])).map(b"".join)))
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    order, lcp = SortedStrings.of(strings)
    assert [strings[n] for n in order] == sorted(strings)
    adjacent_pairs = itertools.pairwise(sorted(strings))
    assert lcp[1:].tolist() == [len(commonprefix(pair)) for pair in adjacent_pairs]


def test_dedup_matches_brute_force_near_length_threshold(spark):
    rng = random.Random(1)
    texts = [
        *make_edge_case_texts(),
        "x" * 400,
        "y" * 401,
        "ж" * 150 + "д" * 51,
        "ж" * 150 + "д" * 50 + "е",
    ]
    for size in (399, 400, 401, 1500):
        passage = generate_text(rng, size)[:size]
        texts += [
            f"{generate_text(rng, 90)}{n}{passage}{n}{generate_text(rng, 90)}"
            for n in range(3)
        ]
        texts.append(f"<{passage[::-1]}>[{passage[::-1]}]")
    assert_equals_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length", [8, 21, 70])
def test_dedup_of_common_phrases_matches_brute_force_across_many_buckets(spark, length):
    rng = random.Random(length)
    phrases = [
        "a",
        "b",
        "ab" * 6,
        *(generate_text(rng, length)[: length // n] for n in (1, 2, 3)),
    ]
    texts = [
        "".join(rng.choices(phrases, k=rng.randint(0, 12))) + str(n) for n in range(500)
    ]
    assert_equals_brute_force(spark, texts, length, bucket_text_bytes=40 * length)


def test_passage_in_every_document_does_not_skew_buckets(spark):
    rng, windows = random.Random(2), Windows(64)
    passage = generate_text(rng, 14)
    texts = [
        f"{generate_text(rng, 2)}{passage}{generate_text(rng, 2)}" for _ in range(4000)
    ]
    keyed_df = make_documents_df(spark, texts).select(
        col("doc_id").alias("id_hash"),
        lit(0).alias("text_hash"),
        col("text").cast("binary"),
    )
    splitters, _ = suffix_dedup._sample_splitters(keyed_df, windows, 10_000)
    suffixes = [
        s for n, text in enumerate(texts) for s in windows.suffixes(text.encode(), n, 0)
    ]
    keys = suffix_dedup._sort_keys(suffixes, windows, True)
    bucket_sizes = Counter(
        sum(splitter <= key for splitter in splitters.value) for key in keys
    )
    assert max(bucket_sizes.values()) < 0.05 * len(suffixes)


def test_suffix_search_limits_input_batch_bytes(spark, monkeypatch):
    rng = random.Random(3)
    original_suffixes = suffix_dedup._suffixes
    oversized_batches = spark.sparkContext.accumulator(0)

    def spy_suffixes(batches, windows):
        for batch in batches:
            oversized_batches.add(batch.nbytes > 3 << 20)
            yield from original_suffixes([batch], windows)

    monkeypatch.setattr(suffix_dedup, "_suffixes", spy_suffixes)
    duplicate_text, *unique_texts = (rng.randbytes(10_000).hex() for _ in range(300))
    docs_df = make_documents_df(
        spark, [duplicate_text, *unique_texts, duplicate_text]
    ).coalesce(1)
    rows = sorted(remove_repeats(docs_df).collect())
    assert [row.remaining.decode() for row in rows] == ["", *unique_texts, ""]
    assert oversized_batches.value == 0


def test_sparse_matches_from_many_buckets_are_checkpointed_to_few_files(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 20)
    texts = [
        f"{generate_text(rng, 40)}{passage}{generate_text(rng, 40)}" for _ in range(60)
    ]
    docs_df = checkpoint(make_documents_df(spark, texts))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.rglob("part-*"))
    deduped_df = remove_repeats(docs_df, 64, bucket_text_bytes=1500)
    assert 0 < len(set(checkpoint_dir.rglob("part-*")) - files_before) <= 3
    assert [passage.encode() in row.remaining for row in deduped_df.collect()] == [
        False
    ] * len(texts)
