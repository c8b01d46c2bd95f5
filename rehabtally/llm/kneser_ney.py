"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. The counts are stored in sorted
hash arrays, which workers memory-map to score texts without a shuffle.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rehabtally.llm.hash_arrays import HashArrays, distribute_for_mmap
from rehabtally.llm.ngram_counts import (
    START_ID,
    CountOfCounts,
    count_grams,
    count_vocabulary,
)
from rehabtally.llm.tasks import map_texts, text_bytes
from rehabtally.llm.tokens import (
    TOKENIZERS,
    Tokens,
    distinct,
    downcast_unsigned,
    row_hashes,
)
from rehabtally.session import new_scratch_path
from rehabtally.sources.files import exists, read_json, write_json

SCORE_COLUMNS = "n_tokens long, n_known long, base_score double, score double"

_METADATA_FILE = "model.json"
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def discounts(count_of_counts: CountOfCounts) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+, using defaults if data is too sparse."""
    n = count_of_counts[:4]
    if not all(n):
        return _FALLBACK_DISCOUNTS
    y = n[0] / (n[0] + 2 * n[1])
    estimates = tuple(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class Scorer:
    """Executor-side callable that computes the ``SCORE_COLUMNS`` for a batch of texts."""

    tokenize: Callable[[Sequence[bytes]], Tokens]
    vocabulary: HashArrays
    tables: Sequence[HashArrays]
    spectra: Sequence[CountOfCounts]
    vocabulary_size: int
    train_tokens: int

    def __call__(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        tokens = self.tokenize(texts)
        type_indices, type_codes = distinct(tokens.hashes)
        ids, counts = self.vocabulary.lookup(row_hashes([tokens.hashes[type_indices]]))
        base_scores = np.log10(
            (counts + 1) / (self.train_tokens + self.vocabulary_size + 1)
        )
        windows = tokens.windows(
            downcast_unsigned(ids)[type_codes], len(self.tables), START_ID
        )
        ngram_indices, ngram_codes = distinct(row_hashes(windows))
        scores = np.log10(
            self._evaluate([column[ngram_indices] for column in windows])[0]
        )
        per_token = (
            (counts > 0)[type_codes],
            base_scores[type_codes],
            scores[ngram_codes],
        )
        return [tokens.lengths, *map(tokens.sum_by_text, per_token)]

    def _evaluate(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct n-gram's last-token probability and its statistics as a context."""
        stats = self.spectra[len(ngrams) - 1]
        if len(ngrams) == 1:
            lower_order_prob = 1 / (self.vocabulary_size + 1)
            n1 = stats.n1
            n2 = stats.n2
            n3_plus = stats.grams - n1 - n2
            sum3_plus = stats.total - n1 - 2 * n2
        else:
            lower_ngrams = [
                np.concatenate(pair) for pair in zip(ngrams[1:], ngrams[:-1])
            ]
            indices, codes = distinct(row_hashes(lower_ngrams))
            probs, context_stats = self._evaluate(
                [column[indices] for column in lower_ngrams]
            )
            suffixes, contexts = np.split(codes, 2)
            lower_order_prob = probs[suffixes]
            n1, n2, n3_plus, sum3_plus = context_stats.take(contexts, axis=1)
        values = self.tables[len(ngrams) - 1].lookup(row_hashes(ngrams))
        count = values[0]
        discount = np.array([0, *discounts(stats)])
        backoff_mass = discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus
        mass = count - discount[np.minimum(count, 3)] + backoff_mass * lower_order_prob
        total = n1 + 2 * n2 + sum3_plus
        return (
            np.where(total > 0, mass / np.maximum(total, 1), lower_order_prob),
            values[1:],
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata for a fitted model: the locations of its arrays and their summary statistics.

    Each text is left-padded with start tokens to fill the context and followed by one end token.
    Unknown tokens share one slot in the uniform distribution that the unigrams back off to.
    """

    unit: str
    vocabulary_folder: str
    vocabulary_shards: int
    vocabulary_size: int
    train_tokens: int
    gram_folder: str
    gram_shards: int
    spectra: Sequence[Sequence[int]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        unit: str = "words",
        folder: str | None = None,
        text_col: str = "text",
        choose: Callable[[list[bytes]], list[bytes]] = list,
    ) -> Self:
        """Fit on all texts, or those selected by ``choose``, and save to a new shared ``folder``.

        ``unit`` is "words" or "characters". Null texts are treated as empty, and duplicate rows are
        each counted. With no training texts, every token is unknown and has probability 1.
        """
        if order < 1:
            raise ValueError("An n-gram has at least one token")
        spark = docs.sparkSession
        tokenize = TOKENIZERS[unit]
        folder = folder or new_scratch_path(spark, "language-model")
        if exists(spark, f"{folder}/{_METADATA_FILE}"):
            raise FileExistsError(f"{folder} holds a model already")

        def tokenize_selected(texts: list[bytes]) -> Tokens | None:
            selected = choose(texts)
            return tokenize(selected) if selected else None

        texts = docs.select(text_bytes(text_col))
        run_id = uuid.uuid4().hex
        num_partitions = max(1, texts.rdd.getNumPartitions())
        token_table = HashArrays(
            f"{folder}/vocabulary-{run_id}", "tokens", num_partitions
        )
        vocab_stats = count_vocabulary(texts, tokenize_selected, order, token_table)
        distribute_for_mmap(spark, token_table.folder)
        gram_folder = f"{folder}/grams-{run_id}"
        shards = vocab_stats.gram_shards(spark.sparkContext.defaultParallelism)
        model = cls(
            unit=unit,
            vocabulary_folder=token_table.folder,
            vocabulary_shards=token_table.shards,
            vocabulary_size=vocab_stats.size,
            train_tokens=vocab_stats.tokens,
            gram_folder=gram_folder,
            gram_shards=shards,
            spectra=count_grams(
                texts,
                tokenize_selected,
                token_table,
                _ngram_tables(gram_folder, order, shards),
            ),
        )
        write_json(spark, f"{folder}/{_METADATA_FILE}", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**read_json(spark, f"{folder}/{_METADATA_FILE}"))

    def scorer(self, spark: SparkSession) -> Scorer:
        distribute_for_mmap(spark, self.vocabulary_folder)
        distribute_for_mmap(spark, self.gram_folder)
        return Scorer(
            TOKENIZERS[self.unit],
            HashArrays(self.vocabulary_folder, "tokens", self.vocabulary_shards),
            _ngram_tables(self.gram_folder, len(self.spectra), self.gram_shards),
            [CountOfCounts(*stats) for stats in self.spectra],
            self.vocabulary_size,
            self.train_tokens,
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[Column | str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return the ``keep`` columns, ``SCORE_COLUMNS`` and perplexity for each row of ``docs``.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. A null or
        empty text is scored as a single end token.
        """
        scored = map_texts(
            docs, self.scorer(docs.sparkSession), SCORE_COLUMNS, keep, text_col
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def _ngram_tables(folder: str, order: int, shards: int) -> list[HashArrays]:
    return [
        HashArrays(folder, f"order{length}", shards) for length in range(1, order + 1)
    ]
