import itertools
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rehabtally.llm.packing import batch_sequences, optimal_bounds, pack_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def test_optimal_bounds_minimize_padding():
    rng = random.Random(1)
    for num_buckets in [1, 2, 3, 4, 20] * 10:
        histogram = {
            length: rng.randint(1, 50) for length in rng.sample(range(1, 99), 9)
        }

        def compute_padded_size(bounds):
            return sum(
                n * min(b for b in bounds if b >= size) for size, n in histogram.items()
            )

        candidates = itertools.combinations(histogram, min(num_buckets, 9) - 1)
        min_padded_size = min(
            compute_padded_size([*inner_bounds, max(histogram)])
            for inner_bounds in candidates
        )
        bounds = optimal_bounds(histogram, num_buckets)
        assert (
            len(bounds) <= num_buckets
            and compute_padded_size(bounds) == min_padded_size
        )


def test_batches_fill_up_to_token_budget_and_preserve_all_text(spark):
    rng = random.Random(2)
    texts = [
        *make_edge_case_texts(),
        *(f" {generate_text(rng, n)}\n" for n in [64, 65, 128, *range(1, 200, 3)]),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, texts), max_length=64, token_budget=256, buckets=4
    )
    reassembled_texts = defaultdict(str)
    batches = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.n_tokens == len(split_words(row.text)) <= row.padded_length
        assert row.first_token == 64 * row.piece
        reassembled_texts[row.doc_id] += row.text
        batches[row.batch_id].append(row)
    assert reassembled_texts == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for rows in batches.values():
        [(bucket, padded_length)] = {(row.bucket, row.padded_length) for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) * padded_length <= 256
        partial_batch_buckets += [bucket] * (len(rows) < 256 // padded_length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_custom_tokenizer_determines_sequence_lengths(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1}, "?"))
    path = str(tmp_path / "t.json")
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path)
    packed_df = pack_documents(
        make_documents_df(spark, ["a,a", None]), max_length=2, tokenizer_path=path
    )
    expected = [(0, 0, [1, 0], 2), (0, 1, [1], 1), (1, 0, [], 1)]
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "token_ids", "padded_length"
        )
        == expected
    )


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        batch_sequences(
            make_df(spark, "id long, n long", [(1, None), (2, 99)]), "n", ["id"], 64, 2
        )
