import itertools
import random

import numpy as np
import pytest

from rehabtally.llm.crf import LinearChainPosterior
from rehabtally.llm.language_id import (
    NormalizedWords,
    fit_language_tagger,
    identify_languages,
)
from rehabtally.llm.queries import language_labels
from rehabtally.sources.tables import read_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    langs = ["aa"] * 60 + ["bb"] * 20 + ["cc"]
    rows = [
        (n, generate_text(rng, 80, lang), lang, None) for n, lang in enumerate(langs)
    ]
    rows += [
        (None, None, "xx", None),
        (98, "123", "yy", None),
        (99, generate_text(rng, 9), None, None),
    ]
    return fit_language_tagger(
        make_df(spark, DOCUMENT_SCHEMA, rows), sample_documents=30
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(lengths.sum(), 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for indices in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(indices))), int)
        scores = emissions[indices, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = LinearChainPosterior(emissions, lengths, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_splits_code_switched_text_at_language_boundaries(spark, tagger):
    rng = random.Random(2)
    text = " ".join(
        generate_text(rng, n, lang) for lang, n in [("aa", 6), ("cc", 30), ("bb", 4)]
    )
    [row] = identify_languages(make_documents_df(spark, [text]), tagger).collect()
    assert list(map(tuple, row.spans)) == [("aa", 0, 6), ("cc", 6, 30), ("bb", 36, 4)]
    assert row.lang_pred == "cc" and 0.6 < row.score < 0.9


def test_trains_only_on_labeled_alphabetic_text_and_favors_self_transitions(tagger):
    assert tagger.languages == sorted(SYLLABLES)
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_lexicon_counts_words_across_entire_long_document(spark):
    rng = random.Random(4)
    text = f"zebra {generate_text(rng, 1000)} zebra {generate_text(rng, 1000)} zebra"
    lexicon = fit_language_tagger(make_documents_df(spark, [text])).lexicon
    known_indices, _ = lexicon.entries(NormalizedWords([[b"zebra", b"unseen"]]))
    assert known_indices.tolist() == [0]


def test_classifies_edge_case_documents_using_full_text(spark, tagger):
    rng = random.Random(3)
    texts = [
        *make_edge_case_texts(),
        generate_text(rng, 2000, "bb") + " " + generate_text(rng, 9000, "cc"),
    ]
    rows = (
        identify_languages(make_documents_df(spark, texts), tagger)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
    assert [row.lang_pred for row in rows[-2:]] == ["aa", "cc"]
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [None]), tagger)
    ) == [(0, "und", 0.0, [])]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = language_labels(spark, medium_dir).filter("held_out")
    joined_df = predictions.join(read_table(spark, medium_dir, "documents"), "doc_id")
    pairs = collect_sorted_tuples(joined_df, "lang", "lang_pred")
    assert sum(label == prediction for label, prediction in pairs) > 0.97 * len(pairs)
