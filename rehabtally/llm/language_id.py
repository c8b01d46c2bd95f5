"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its entry in a learned lexicon.
Each document has only one label, so the CRF is trained on synthetic code-switched sequences
sampled from the documents, from which it learns the transition weights between languages.
"""

import itertools
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, row_number

from rehabtally.llm.columns import deterministic_uniform
from rehabtally.llm.crf import LinearChainPosterior
from rehabtally.llm.tasks import map_texts
from rehabtally.llm.tokens import code_points, distinct, row_hashes
from rehabtally.operators.lookup import Lookup, join_lookups

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)
_LEXICON_MIN_COUNT = 3
_TRAINING_STEPS = 80
_SEQUENCES_PER_STEP = 96
_RUNS_PER_SEQUENCE = 3
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.6
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "spans array<struct<lang string, first_word long, n_words long>>"
)


class NormalizedWords:
    """The distinct words in a batch of sequences, reduced to lowercase letters and marks."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]) -> None:
        self.lengths = np.array([len(words) for words in sequences])
        encoded = pa.array(
            list(itertools.chain(*sequences)), pa.large_binary()
        ).dictionary_encode()
        self.word_at = encoded.indices.to_numpy()
        self.size = len(encoded.dictionary)
        joined = b" ".join(
            [b"", *encoded.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        characters = code_points(joined.decode(errors="replace").lower())
        indices, codes = distinct(characters)
        categories = np.array(
            [unicodedata.category(chr(c))[0] for c in characters[indices]]
        )
        keep_mask = np.isin(categories, ["L", "M"])[codes] | (characters == ord(" "))
        self._characters = characters[keep_mask]
        self._gaps = np.flatnonzero(self._characters == ord(" "))
        self._owner = np.repeat(np.arange(self.size), np.diff(self._gaps))
        is_letter = (categories == "L")[codes[keep_mask][:-1]]
        self.letters = np.bincount(self._owner[is_letter], minlength=self.size)

    def hashes(self) -> np.ndarray:
        offsets = (np.arange(len(self._owner)) - self._gaps[self._owner]).astype(
            np.uint64
        )
        return np.add.reduceat(
            row_hashes([offsets, self._characters[:-1]]), self._gaps[:-1]
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, hashes) for the character n-grams of each space-padded word."""
        starts = np.arange(len(self._owner))
        return self._runs(
            starts[starts + length - 1 <= self._gaps[self._owner + 1]], length
        )

    def affixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, hashes) for the prefix and suffix of each long enough word."""
        eligible = np.diff(self._gaps) > length
        starts = np.concatenate(
            [self._gaps[:-1][eligible], self._gaps[1:][eligible] - length]
        )
        return self._runs(starts, length + 1)

    def _runs(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        columns = [self._characters[offset:][starts] for offset in range(length)]
        return self._owner[starts], row_hashes(columns)


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, each with a feature for its top language and confidence."""

    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, words: NormalizedWords, labels: np.ndarray, num_languages: int) -> Self:
        hashes, codes = np.unique(words.hashes(), return_inverse=True)
        pairs, counts = np.unique(
            codes[words.word_at] * num_languages + labels, return_counts=True
        )
        word_ids, language_ids = np.divmod(pairs, num_languages)
        totals = np.bincount(word_ids, counts)
        top_pairs = np.lexsort((counts, word_ids))[np.cumsum(np.bincount(word_ids)) - 1]
        components = (
            language_ids[top_pairs],
            4 * counts[top_pairs] // totals,
            np.log2(totals) // 2,
        )
        features = row_hashes([component.astype(np.uint64) for component in components])
        is_frequent = totals >= _LEXICON_MIN_COUNT
        return cls(hashes[is_frequent], features[is_frequent])

    def entries(self, words: NormalizedWords) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes()
        positions = np.searchsorted(self.words, hashes)
        known = np.flatnonzero(
            np.searchsorted(self.words, hashes, side="right") > positions
        )
        return known, self.features[positions[known]]


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF with per-language weights for hashed features and language transitions."""

    languages: Sequence[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(cls, examples: Sequence[tuple[str, bytes]], seed: int = 0) -> Self:
        """Train with AdaGrad on code-switched sequences sampled from (language, text) pairs."""
        languages = sorted({language for language, _ in examples})
        corpora = [
            [t.split() for label, t in examples if label == lang] for lang in languages
        ]
        words = NormalizedWords([list(itertools.chain(*corpus)) for corpus in corpora])
        labels = np.repeat(np.arange(len(corpora)), words.lengths)
        tagger = cls(
            languages,
            Lexicon.of(words, labels, len(languages)),
            np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32),
            np.zeros((len(languages), len(languages))),
        )
        params = tagger.weights, tagger.transitions
        rates = _LEARNING_RATE, _TRANSITION_LEARNING_RATE
        accumulators = [np.ones_like(param) for param in params]
        rng = np.random.default_rng(seed)
        for _ in range(_TRAINING_STEPS):
            gradients = tagger.gradients(*_sample_code_switched_sequences(corpora, rng))
            for param, rate, accumulator, gradient in zip(
                params, rates, accumulators, gradients
            ):
                accumulator += gradient**2
                param += rate * gradient / np.sqrt(accumulator)
        return tagger

    def __call__(self, texts: Sequence[bytes]) -> list[list]:
        """Predict each text's language, its expected fraction of the letters, and the spans."""
        words = NormalizedWords([text.split() for text in texts])
        marginals = self._chains(words, *self._features(words)).marginals()
        n_letters = words.letters[words.word_at]
        offsets = np.cumsum(words.lengths)[:-1]
        predictions = map(
            self._verdict, np.split(marginals, offsets), np.split(n_letters, offsets)
        )
        return [list(column) for column in zip(*predictions)]

    def gradients(
        self, words: NormalizedWords, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed - expected) for weights and transitions."""
        word_ids, feature_ids = self._features(words)
        posterior = self._chains(words, word_ids, feature_ids)
        one_hot = np.eye(len(self.languages))[labels]
        weight_grad = np.empty_like(self.weights)
        for row, residuals in zip(weight_grad, (one_hot - posterior.marginals()).T):
            word_residuals = np.bincount(words.word_at, residuals)
            row[:] = np.bincount(feature_ids, word_residuals[word_ids], len(row))
        dest = np.delete(
            np.arange(len(labels)), np.cumsum(words.lengths) - words.lengths
        )
        return (
            weight_grad,
            one_hot[dest - 1].T @ one_hot[dest] - posterior.expected_transitions(),
        )

    def _features(self, words: NormalizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, feature indices). Words without letters have no features."""
        feature_groups = [
            *map(words.ngrams, _NGRAM_LENGTHS),
            *map(words.affixes, _AFFIX_LENGTHS),
            self.lexicon.entries(words),
        ]
        word_ids, hashes = map(np.concatenate, zip(*feature_groups))
        has_letters = (words.letters > 0)[word_ids]
        return word_ids[has_letters], (
            hashes[has_letters] >> (64 - _FEATURE_BITS)
        ).astype(np.intp)

    def _chains(
        self, words: NormalizedWords, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> LinearChainPosterior:
        scores = [
            np.bincount(word_ids, row.take(feature_ids), words.size)
            for row in self.weights
        ]
        emissions = np.column_stack(scores).take(words.word_at, axis=0)
        return LinearChainPosterior(emissions, words.lengths, self.transitions)

    def _verdict(
        self, marginals: np.ndarray, n_letters: np.ndarray
    ) -> tuple[str, float, list]:
        if not n_letters.any():
            return UNDETERMINED, 0.0, []
        scores = n_letters @ marginals
        labels = marginals.argmax(axis=1)
        boundaries = [
            0,
            *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(),
            len(labels),
        ]
        spans = [
            (self.languages[labels[a]], a, b - a)
            for a, b in itertools.pairwise(boundaries)
        ]
        return (
            self.languages[scores.argmax()],
            float(scores.max() / scores.sum()),
            spans,
        )


def fit_language_tagger(
    docs: DataFrame,
    sample_documents: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageTagger:
    """Train a tagger on the full text of at most ``sample_documents`` labelled documents.

    The sample is deduplicated and stratified equally by language, with at least one document each.
    Rows with a null language or no letters are dropped. If no rows remain, the tagger labels every
    text ``UNDETERMINED``.
    """
    labelled = docs.select(col(lang_col).alias("lang"), col(text_col).alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn(
        "draw", deterministic_uniform("language sample", "text")
    )
    lang_stats = Lookup.of(
        labelled.groupBy("lang").agg(
            approx_count_distinct("draw").alias("texts"), F.min("draw").alias("lowest")
        ),
        ["lang"],
    )
    if lang_stats.size.rows > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    quota = max(1, sample_documents // max(1, lang_stats.size.rows))
    is_candidate = col("draw") <= col("lowest") + 2 * quota / col("texts")
    candidates = join_lookups(labelled, lang_stats).filter(is_candidate)
    texts = candidates.select("lang", "draw", "text").distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = texts.withColumn("rank", rank).filter(col("rank") <= quota).collect()
    examples = sorted(
        (row.lang, row.text.encode()) for row in sample if row.text.strip()
    )
    return LanguageTagger.train(examples or [(UNDETERMINED, UNDETERMINED.encode())])


def identify_languages(
    docs: DataFrame,
    tagger: LanguageTagger,
    keep: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tag each row's full text, returning ``keep``, ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the expected fraction of letters in ``lang_pred``. A span is a run of words,
    indexed from 0, with the same most likely language. Null texts and texts without letters are
    ``UNDETERMINED``, with score 0 and no spans. Ties go to the language that sorts first.
    """
    return map_texts(docs, tagger, _PREDICTION_SCHEMA, keep, text_col)


def _sample_code_switched_sequences(
    corpora: Sequence[Sequence[list[bytes]]], rng: np.random.Generator
) -> tuple[NormalizedWords, np.ndarray]:
    """Return sequences of word spans sampled from random languages, with per-word labels."""
    sequences, labels = [], []
    for _ in range(_SEQUENCES_PER_STEP):
        sequences.append([])
        for language in rng.integers(len(corpora), size=_RUNS_PER_SEQUENCE):
            words = corpora[language][rng.integers(len(corpora[language]))]
            start = rng.integers(len(words))
            span = words[start : start + rng.geometric(1 / _MEAN_RUN_WORDS)]
            sequences[-1] += span
            labels += [language] * len(span)
    return NormalizedWords(sequences), np.array(labels)
