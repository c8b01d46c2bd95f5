import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rehabtally.llm import counting, hash_arrays, ngram_counts
from rehabtally.llm.hash_arrays import HashArrays
from rehabtally.llm.kneser_ney import KneserNeyModel, discounts
from rehabtally.llm.ngram_counts import CountOfCounts
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_edge_case_texts,
    generate_text,
    split_words,
)

START, END = object(), object()
TOKENIZERS = {
    "words": lambda text: split_words(lower_ascii(text)),
    "characters": lambda t: t or "",
}


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of the recursive Kneser-Ney formula."""

    def __init__(self, sentences, order):
        self.order = order
        counts = Counter(
            ngram for sentence in sentences for ngram in self.grams(sentence)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = (
                0,
                *discounts(CountOfCounts(n[1], n[2], n[3], n[4], 0, 0)),
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(self.cut(context, c) for c in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, sentence):
        padded = [START] * (self.order - 1) + [*sentence, END]
        return list(zip(*(padded[start:] for start in range(self.order))))

    def cut(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.cut(context, count) + discount_mass * lower_order_prob
        ) / total


@pytest.mark.parametrize("unit, order", [("words", 1), ("words", 3), ("characters", 4)])
def test_scores_match_reference_model(spark, monkeypatch, unit, order):
    monkeypatch.setattr(
        ngram_counts.VocabularyStats, "gram_shards", lambda self, cores: 5
    )
    rng, tokenize = random.Random(1), TOKENIZERS[unit]
    train_texts = [
        *make_edge_case_texts(),
        *(generate_text(rng, 40) for _ in range(30)),
    ]
    texts = [*train_texts, generate_text(rng, 50), generate_text(rng, 20, "cc")]
    model = KneserNeyModel.fit(make_documents_df(spark, train_texts), order, unit)
    reference = ReferenceKneserNeyModel(map(tokenize, train_texts), order)
    token_counts = Counter(
        token for text in train_texts for token in [*tokenize(text), END]
    )
    assert (model.train_tokens, model.vocabulary_size) == (
        token_counts.total(),
        len(token_counts),
    )
    rows = model.score(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        tokens, denominator = [*tokenize(text), END], token_counts.total() + len(
            token_counts
        ) + 1
        probabilities = map(reference.probability, reference.grams(tokenize(text)))
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in token_counts for t in tokens),
        )
        add_one_score = sum(
            math.log10((token_counts[token] + 1) / denominator) for token in tokens
        )
        assert row.base_score == pytest.approx(add_one_score)
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))


def test_reference_probabilities_sum_to_one_for_each_context():
    rng = random.Random(2)
    reference = ReferenceKneserNeyModel(
        [split_words(generate_text(rng, 200)) for _ in range(20)], 3
    )
    tokens = [*reference.followers[()], "unknown"]
    for context in [(START, START), (START, "ta"), ("ta", "ko"), ("unknown", "mi")]:
        assert sum(
            reference.probability((*context, t)) for t in tokens
        ) == pytest.approx(1)


def test_discounts_match_known_values():
    assert discounts(CountOfCounts(100, 50, 20, 10, 0, 0)) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert discounts(CountOfCounts(7, 0, 0, 0, 0, 0)) == (0.5, 1.0, 1.5)


def test_empty_model_reloads_with_no_known_tokens(spark, output):
    KneserNeyModel.fit(make_documents_df(spark, []), folder=output)
    [row] = (
        KneserNeyModel.load(spark, output)
        .score(make_documents_df(spark, ["a b"]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.score, row.perplexity) == (3, 0, 0, 1)
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(make_documents_df(spark, []), folder=output)


def test_fetches_model_from_unmounted_storage(spark, monkeypatch):
    docs = make_documents_df(spark, ["a b a b", "b c"])
    expected = KneserNeyModel.fit(docs, 2).score(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda folder: False)
    assert (
        KneserNeyModel.fit(docs, 2).score(docs).orderBy("doc_id").collect() == expected
    )


@pytest.mark.parametrize(
    "size, largest", [(3, 3), (1000, 3), (1000, 2**40), (2_000_000, 900)]
)
def test_hash_arrays_round_trip(output, size, largest):
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=size + 1000, dtype=np.uint64)
    hashes[:3] = 0, 2**12, 2**64 - 1
    values = rng.integers(1, largest, size=size, dtype=np.uint64)
    table = HashArrays(output, "test", 7)
    for shard in range(7):
        shard_mask = table.shard_of(hashes[:size]) == shard
        table.write(shard, hashes[:size][shard_mask], [values[shard_mask]])
    [actual] = table.lookup(hashes)
    assert np.array_equal(actual[:size], values) and not actual[size:].any()


def test_counts_are_correct_with_small_buffers_and_blocks(monkeypatch):
    monkeypatch.setattr(counting, "_BUFFER_ROWS", 200)
    keys = np.random.default_rng(0).zipf(1.3, size=(20, 2, 150)).astype(np.uint64)
    partial_counts = counting.partial_sums(
        counting.Counts.of(list(batch)) for batch in keys
    )
    blocks = [
        b
        for c in partial_counts
        for _, b in counting.to_blocks(c, (c.keys[1] % 3).astype(int))
    ]
    result = counting.total(
        map(counting.from_block, blocks), counting.Counts.empty(2, 1)
    )
    expected = Counter(pair for batch in keys for pair in zip(*batch))
    assert dict(zip(zip(*result.keys), result.values[0])) == expected
