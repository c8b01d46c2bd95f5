import random
import re
from collections import Counter

import pytest

from rehabtally.llm.quality import PerplexityBands
from rehabtally.llm.queries import quality_verdicts
from rehabtally.sources.tables import read_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def reference_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def add_symbol_noise(rng, text):
    # Generate deliberately corrupted synthetic text.
    return " ".join(word + rng.choice(["", "#", "$%", "<|>"]) for word in text.split())


def perturb_words(rng, text):
    words = text.split()
    words[rng.randrange(len(words))] = generate_text(rng, 1)
    words.insert(rng.randrange(len(words)), generate_text(rng, 1))
    return " ".join(words)


def perturb_spacing(rng, text):
    words = text.split()
    for index in rng.sample(range(len(words) - 1), 2):
        words[index] += " "
    return " ".join(words)


def test_counts_match_brute_force(spark):
    filler = [f"w{n}" for n in range(40)]
    borderline = [" ".join([*"abcde", *filler[:n], *"abcde"]) for n in (39, 40)]
    texts = [
        *make_edge_case_texts(),
        "a a a a a",
        "a a a a a a",
        "a b c d e A b c d e",
        *borderline,
    ]
    rows = (
        PerplexityBands()
        .assess(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[1:7]) for row in rows] == list(map(reference_counts, texts))
    assert [row.base_failed for row in rows[-2:]] == [True, False]
    assert not any(row.kept for row in rows if row.base_failed)


def test_applies_upper_and_lower_perplexity_thresholds_per_language(spark):
    rng = random.Random(1)

    # Generate deliberately corrupted synthetic text.
    def generate_noise():
        return " ".join("".join(rng.choices("bcdfgjpqwxyz", k=6)) for _ in range(150))

    def generate_spam(start):
        return " ".join(f"{'buy-now-' * 8}{n}" for n in range(start, start + 150))

    noisy = [(text, "aa") for text in [generate_noise(), *map(generate_spam, range(8))]]
    clean = [(generate_text(rng, 150, lang), lang) for lang in ["aa", "bb"] * 100]
    clean += [(clean[0][0], "aa")] * 300 + [(generate_noise(), None) for _ in range(3)]
    rows = [(n, *row, None) for n, row in enumerate(noisy + clean)]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    bands = PerplexityBands(min_ratio=1.5)
    high_outlier, *low_outliers = (
        bands.assess(docs).filter("NOT kept").orderBy("doc_id").collect()
    )
    assert (
        high_outlier.doc_id == 0
        and high_outlier.perplexity > high_outlier.max_perplexity
    )
    assert [row.perplexity < row.min_perplexity for row in low_outliers] == [True] * 8
    assert collect_sorted_tuples(bands.keep(docs)) == rows[len(noisy) :]


@pytest.mark.parametrize("vary", [perturb_words, perturb_spacing])
def test_quality_filter_is_robust_to_many_near_duplicates(spark, vary):
    rng = random.Random(2)
    clean = [generate_text(rng, 150) for _ in range(200)]
    noisy = [add_symbol_noise(rng, generate_text(rng, 150)) for _ in range(10)]
    near_duplicates = [vary(rng, clean[0]) for _ in range(105)]
    docs = make_documents_df(spark, noisy + clean + near_duplicates)
    rows = PerplexityBands().assess(docs).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [False] * len(noisy) + [True] * len(
        clean + near_duplicates
    )
    assert all(row.max_perplexity < 6 * row.min_perplexity for row in rows)


def test_low_resource_language_falls_back_to_global_thresholds(spark):
    rng = random.Random(3)
    noisy = [(add_symbol_noise(rng, generate_text(rng, 150)), None) for _ in range(20)]
    # Add deliberately corrupted synthetic text.
    noisy += [
        (" ".join("".join(rng.choices("bdfjpqwxyz", k=6)) for _ in range(150)), "xx")
    ]
    clean = [(generate_text(rng, 150, lang), lang) for lang in ["aa", "bb"] * 100]
    clean += [(generate_text(rng, 150), "yy")]
    rows = [(n, *row, None) for n, row in enumerate(noisy + clean)]
    results = (
        PerplexityBands()
        .assess(make_df(spark, DOCUMENT_SCHEMA, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [False] * len(noisy) + [True] * len(clean)
    assert all(row.max_perplexity is not None for row in results)


def test_quality_predictions_agree_with_held_out_labels(spark, medium_dir):
    predictions = quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    labeled_df = predictions.join(read_table(spark, medium_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_tuples(labeled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
