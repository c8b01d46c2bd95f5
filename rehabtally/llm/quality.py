"""Filter out documents whose perplexity is outside the typical band for their language.

Count-based heuristics first reject short or repetitive texts. Character-level modified Kneser-Ney
models are then trained on all remaining texts with a low symbol-to-word ratio. Noise scores above
its language's perplexity band, and templated filler scores below it.

A model underestimates the perplexity of its training data. To avoid leakage, texts are split into
two folds, keeping exact and near duplicates together, and each fold is scored by the model trained
on the other. Each duplicate cluster counts once toward a band, regardless of its size.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    percentile,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from rehabtally.llm.bloom import BloomFilter, bloom_anti_join
from rehabtally.llm.columns import group_key, null_to_empty
from rehabtally.llm.copy_classes import find_cluster_roots, minhash_signatures
from rehabtally.llm.kneser_ney import KneserNeyModel, Scorer
from rehabtally.llm.tasks import map_texts
from rehabtally.llm.tokens import Tokens, distinct, tokenize_exact_words, row_hashes
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.session import checkpoint, run_in_parallel

MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
MAX_PROSE_SYMBOLS_PER_WORD = 0.1
MIN_BAND_CLASSES = 3

_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_NORMAL_IQR = 1.349
_SKETCH_SCHEMA = "signatures array<long>, is_filler boolean"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, is_prose boolean, log_perplexity double"
)


class TextCounts(NamedTuple):
    """Count-based quality metrics for a batch of texts, with one array element per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Self:
        words = tokenize_exact_words(texts)
        lines_per_text = (
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        )
        return cls(
            n_words=words.lengths - 1,
            word_chars=np.array(
                [len(t.translate(None, _NOT_WORD_CHARACTERS)) for t in texts]
            ),
            n_symbols=np.array(
                [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts]
            ),
            n_dup_lines=np.array(
                [len(lines) - len(set(lines)) for lines in lines_per_text]
            ),
            n_repeat_words=_count_repeated_words(words),
        )

    @property
    def failed(self) -> np.ndarray:
        is_repetitive = 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        return (self.n_words < MIN_WORDS) | is_repetitive

    @property
    def is_prose(self) -> np.ndarray:
        return ~self.failed & (
            self.n_symbols <= MAX_PROSE_SYMBOLS_PER_WORD * self.n_words
        )


@dataclass(frozen=True)
class PerplexityBands:
    """Quality filter that bounds n-gram perplexity around each language's median.

    A band extends ``deviations`` robust standard deviations of log perplexity on each side, and at
    least a factor of ``min_ratio``, so it does not drop a fixed fraction of a clean corpus. It
    widens for texts well under ``steady_words`` words, whose perplexity estimates are noisier.
    """

    order: int = 5
    deviations: float = 5.0
    min_ratio: float = 2.0
    steady_words: int = 50

    def assess(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> DataFrame:
        """Return the ID, text counts, base_failed and kept flags, perplexity and perplexity bounds
        for each row of ``docs``.

        A null text has no words and is rejected. A null language forms its own group. If a language
        has fewer than ``MIN_BAND_CLASSES`` prose clusters in a fold, its band falls back to both
        folds, then to all languages. The heuristics alone are used only if ``docs`` contains no
        prose. Duplicate rows get the same result.
        """
        return self._assess(docs, col(id_col), text_col, lang_col).withColumnRenamed(
            "id", id_col
        )

    def keep(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> DataFrame:
        """Return the rows that pass :meth:`assess`, with all columns and without shuffling them."""
        key = array(xxhash64(id_col), xxhash64(group_key(lang_col), text_col))
        results_df = self._assess(docs, key, text_col, lang_col)
        return bloom_anti_join(docs, key, results_df.filter(~col("kept")).select("id"))

    def _assess(
        self, docs: DataFrame, id_expr: Column, text_col: str, lang_col: str
    ) -> DataFrame:
        spark = docs.sparkSession
        keyed_df = docs.select(
            id_expr.alias("id"),
            group_key(lang_col).alias("language"),
            null_to_empty(text_col).alias("text"),
        ).withColumn("key", xxhash64("text"))
        folds, roots = _split_by_duplicate_cluster(keyed_df)
        fit = partial(
            KneserNeyModel.fit,
            order=self.order,
            unit="characters",
            choose=_filter_prose,
        )
        models = run_in_parallel(spark, *(partial(fit, fold_df) for fold_df in folds))

        def score_fold(fold: int) -> DataFrame:
            compute_metrics = partial(_compute_metrics, models[1 - fold].scorer(spark))
            keep_cols = ["id", "language", "key", lit(fold).alias("half")]
            return map_texts(
                folds[fold], compute_metrics, _METRICS_SCHEMA, keep_cols, "text"
            )

        metrics_df = checkpoint(score_fold(0).unionByName(score_fold(1)))
        log_perplexity = col("log_perplexity")
        median = col("centre")
        margin = col("reach") * sqrt(
            1 + self.steady_words / greatest("n_words", lit(1))
        )
        is_in_band = coalesce(F.abs(log_perplexity - median) <= margin, lit(True))
        return join_lookups(metrics_df, self._bands(metrics_df, roots)).select(
            "id",
            *TextCounts._fields,
            "base_failed",
            (~col("base_failed") & is_in_band).alias("kept"),
            F.pow(10.0, log_perplexity).alias("perplexity"),
            F.pow(10.0, median - margin).alias("min_perplexity"),
            F.pow(10.0, median + margin).alias("max_perplexity"),
        )

    def _bands(self, metrics_df: DataFrame, roots: Lookup) -> Lookup:
        """Compute bands from prose log-perplexity quartiles, counting each duplicate cluster once.

        Values are rounded to bound the size of each group's aggregation state.
        """
        quartiles = percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75])
        robust_stddev = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        margin = greatest(
            self.deviations * robust_stddev, lit(math.log10(self.min_ratio))
        )
        group_cols = ["language", "half"]
        prose_df = join_lookups(
            metrics_df.filter("is_prose").select(*group_cols, "key", "log_perplexity"),
            roots,
        )
        cluster_score = min_by("log_perplexity", "key").alias("log_perplexity")
        clusters_df = prose_df.groupBy(*group_cols, coalesce("root", "key")).agg(
            cluster_score
        )
        band = struct(quartiles[1].alias("centre"), margin.alias("reach")).alias("band")
        rollup_df = clusters_df.rollup(*group_cols).agg(
            band, count("*").alias("classes")
        )
        is_global = col("language").isNull()
        rollup_df = checkpoint(
            rollup_df.filter(is_global | (col("classes") >= MIN_BAND_CLASSES))
        )
        fold_bands = rollup_df.filter("half IS NOT NULL").select(*group_cols, "band")
        lang_bands = rollup_df.filter("half IS NULL").select(
            "language", col("band").alias("both")
        )
        global_band = rollup_df.filter(is_global).select("band").scalar()
        groups_df = metrics_df.select(*group_cols).distinct()
        joined_df = groups_df.join(fold_bands, group_cols, "left").join(
            lang_bands, "language", "left"
        )
        bands = joined_df.select(
            *group_cols, coalesce("band", "both", global_band).alias("band")
        )
        return Lookup.of(bands.select(*group_cols, "band.*"), group_cols)


def _split_by_duplicate_cluster(df: DataFrame) -> tuple[list[DataFrame], Lookup]:
    """Split ``df`` into two folds and return them with a lookup of duplicate cluster roots.

    A text's fold is the parity of its root, so the join is only needed when its key has a different
    parity. Numbered filler is assigned by its own key, because both models must train on it to
    score it below the band.
    """
    sketches_df = checkpoint(
        map_texts(df, _sketch_texts, _SKETCH_SCHEMA, ["key"], "text")
    )
    roots = Lookup.of(find_cluster_roots(sketches_df), ["key"])
    key = col("key")
    parity = pmod("key", lit(2))
    mismatched_df = roots.table.filter(parity != pmod("root", lit(2)))
    filler_df = sketches_df.filter("is_filler").select("key").distinct()
    fold_overrides = Lookup.of(mismatched_df.join(filler_df, "key", "anti"), ["key"])
    candidates_df, unmatched_df = BloomFilter.of(fold_overrides.table, key).split(
        df, key
    )
    joined_df = checkpoint(join_lookups(candidates_df, fold_overrides))
    combined_df = unmatched_df.unionByName(joined_df, allowMissingColumns=True)
    fold = pmod(coalesce("root", "key"), lit(2))
    return [combined_df.filter(fold == index) for index in (0, 1)], roots


def _sketch_texts(texts: Sequence[bytes]) -> list[Sequence]:
    """Return each text's MinHash signatures and whether it is repetitive with digits removed."""
    words = tokenize_exact_words([text.translate(None, _DIGITS) for text in texts])
    is_filler = 100 * _count_repeated_words(words) > MAX_REPEAT_PERCENT * (
        words.lengths - 1
    )
    return [minhash_signatures(texts), is_filler]


def _filter_prose(texts: list[bytes]) -> list[bytes]:
    return list(itertools.compress(texts, TextCounts.of(texts).is_prose))


def _compute_metrics(scorer: Scorer, texts: Sequence[bytes]) -> list[np.ndarray]:
    counts = TextCounts.of(texts)
    n_tokens, _, _, score = scorer(texts)
    return [*counts, counts.failed, counts.is_prose, -score / n_tokens]


def _count_repeated_words(words: Tokens) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text.

    N-grams that overlap the start or end of a text are always unique.
    """
    text_index = np.repeat(
        np.arange(len(words.lengths), dtype=np.uint64), words.lengths
    )
    ngrams = words.windows(words.hashes, REPEAT_WINDOW_WORDS, padding=0)
    _, ngram_ids = distinct(row_hashes([text_index, *ngrams]))
    is_repeat_end = np.bincount(ngram_ids)[ngram_ids] > 1
    is_covered = is_repeat_end.copy()
    for offset in range(1, REPEAT_WINDOW_WORDS):
        is_covered[:-offset] |= is_repeat_end[offset:]
    return words.sum_by_text(is_covered)
