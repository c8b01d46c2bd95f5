"""Count a corpus's vocabulary and n-grams and store them in sorted hash arrays.

The first pass counts tokens and assigns ids roughly by frequency, which keeps n-gram keys compact.
The second counts the highest-order n-grams. Each lower order is then derived from the one above in
a single shuffle, which aggregates both the continuation counts and the context statistics.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from rehabtally.llm.counting import Counts, from_block, partial_sums, to_blocks, total
from rehabtally.llm.hash_arrays import HashArrays
from rehabtally.llm.tasks import checkpoint_and_release, iter_text_chunks
from rehabtally.llm.tokens import Tokens, distinct, downcast_unsigned, row_hashes

# Id 0 is reserved because lookups return it for unknown tokens.
START_ID = 1
_FIRST_TOKEN_ID = 2
_CONTEXT_STATISTICS = 4
_GRAMS_PER_SHARD = 1_200_000
_LEAST_GRAMS_PER_SHARD = 100_000
# Sample one in this many distinct n-grams by hash to estimate the number of shards needed.
_GRAM_SAMPLING_INTERVAL = 4096

# Each row holds either a block of counts or its shard's accumulated statistics ("figures").
_BLOCK_SCHEMA = "shard int, block binary, figures array<long>"
_ARROW_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "figures": pa.list_(pa.int64())}
)

Tokenizer = Callable[[list[bytes]], Tokens | None]
Blocks = Iterable[tuple[int, bytes]]


class VocabularyStats(NamedTuple):
    """Vocabulary size, total token count and estimated number of distinct n-grams."""

    size: int
    tokens: int
    grams: int

    def gram_shards(self, cores: int) -> int:
        parallelism = min(cores, self.grams // _LEAST_GRAMS_PER_SHARD)
        return max(1, parallelism, math.ceil(self.grams / _GRAMS_PER_SHARD))


class CountOfCounts(NamedTuple):
    """The number of n-grams of one order with counts 1 to 4, plus distinct and total counts."""

    n1: int
    n2: int
    n3: int
    n4: int
    grams: int
    total: int


def count_vocabulary(
    texts: DataFrame, tokenize: Tokenizer, order: int, table: HashArrays
) -> VocabularyStats:
    """Write each token's id and count to ``table``."""

    def count_chunk(tokens: Tokens) -> Iterator[Counts]:
        yield Counts.of([tokens.hashes])
        ngram_hashes = row_hashes(tokens.windows(tokens.hashes, order, START_ID))
        sampled_hashes = np.unique(
            ngram_hashes[ngram_hashes < 2**64 // _GRAM_SAMPLING_INTERVAL]
        )
        yield Counts([sampled_hashes], [np.zeros(len(sampled_hashes), np.uint8)])

    def write(shard: int, counts: Counts) -> tuple[Sequence[int], Blocks]:
        is_token = counts.values[0] > 0
        hashes = counts.keys[0][is_token]
        frequency = counts.values[0][is_token]
        sort_order = np.lexsort((hashes, frequency))[::-1]
        ids = (
            _FIRST_TOKEN_ID
            + shard
            + table.shards * np.arange(len(sort_order), dtype=np.uint64)
        )
        table.write(
            shard, row_hashes([hashes[sort_order]]), [ids, frequency[sort_order]]
        )
        return [
            len(ids),
            frequency.sum(),
            (~is_token).sum() * _GRAM_SAMPLING_INTERVAL,
        ], []

    rows = _reduce_shards(
        _count_texts(texts, tokenize, count_chunk, table),
        table,
        Counts.empty(1, 1),
        write,
    )
    return VocabularyStats(*_collect_totals(rows))


def count_grams(
    texts: DataFrame,
    tokenize: Tokenizer,
    vocabulary: HashArrays,
    tables: Sequence[HashArrays],
) -> list[CountOfCounts]:
    """Write the n-grams of order 1, 2, ... to ``tables``, which must have the same shard count.

    The highest order stores raw counts. Lower orders store the continuation count (the number of
    distinct preceding tokens), followed by the context statistics: the number of extensions with
    counts of 1, 2 and 3+, and the sum of the 3+ counts.
    """
    order = len(tables)

    def count_chunk(tokens: Tokens) -> Iterator[Counts]:
        type_indices, codes = distinct(tokens.hashes)
        ids, _ = vocabulary.lookup(row_hashes([tokens.hashes[type_indices]]))
        yield Counts.of(tokens.windows(downcast_unsigned(ids)[codes], order, START_ID))

    def write(shard: int, ngrams: Counts) -> tuple[Sequence[int], Blocks]:
        table = tables[len(ngrams.keys) - 1]
        counts = ngrams.values[0]
        table.write(shard, row_hashes(ngrams.keys), ngrams.values)
        count_of_counts = (np.count_nonzero(counts == n) for n in range(1, 5))
        blocks = (
            block
            for part in _lower_order_counts(ngrams)
            for block in _partition_counts(part, table)
        )
        return (
            CountOfCounts(*count_of_counts, np.count_nonzero(counts), counts.sum()),
            blocks,
        )

    rows = _count_texts(texts, tokenize, count_chunk, tables[-1])
    for length in range(order, 0, -1):
        empty_counts = Counts.empty(
            length, 1 if length == order else 1 + _CONTEXT_STATISTICS
        )
        rows = _reduce_shards(rows, tables[length - 1], empty_counts, write)
    return [
        CountOfCounts(*row)
        for row in np.reshape(_collect_totals(rows), (order, -1)).tolist()
    ]


def _lower_order_counts(ngrams: Counts) -> Iterator[Counts]:
    """Yield partial suffix continuation counts and context statistics from distinct n-grams."""
    is_observed = ngrams.values[0] > 0
    if len(ngrams.keys) == 1 or not is_observed.any():
        return
    keys = [key[is_observed] for key in ngrams.keys]
    counts = ngrams.values[0][is_observed]
    suffixes = Counts.of(keys[1:])
    zero_stats = [np.zeros(suffixes.size, np.uint8)] * _CONTEXT_STATISTICS
    yield Counts(suffixes.keys, [*suffixes.values, *zero_stats])
    context_stats = [counts == 1, counts == 2, counts > 2, counts * (counts > 2)]
    contexts = Counts(keys[:-1], context_stats).summed()
    yield Counts(contexts.keys, [np.zeros(contexts.size, np.uint8), *contexts.values])


def _count_texts(
    texts: DataFrame,
    tokenize: Tokenizer,
    count_chunk: Callable[[Tokens], Iterable[Counts]],
    table: HashArrays,
) -> DataFrame:
    """Return partial count blocks, plus an empty statistics row per shard so every shard runs."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = filter(
            None, (tokenize(chunk) for _, chunk in iter_text_chunks(batches))
        )
        for counts in partial_sums(
            part for tokens in chunks for part in count_chunk(tokens)
        ):
            yield _blocks_to_batch(_partition_counts(counts, table))

    initial_stats = texts.sparkSession.range(0, table.shards, 1, 1).select(
        col("id").cast("int"), lit(None), array().cast("array<long>")
    )
    return texts.mapInArrow(count_partition, _BLOCK_SCHEMA).union(initial_stats)


def _reduce_shards(
    rows: DataFrame,
    table: HashArrays,
    empty_counts: Counts,
    write: Callable[[int, Counts], tuple[Sequence[int], Blocks]],
) -> DataFrame:
    """Sum each shard's blocks in its own task and emit the statistics and blocks from ``write``."""

    def reduce_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_row = {}

        def iter_partial_counts() -> Iterator[Counts]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["block"] is None:
                    stats_row.update(row)
                else:
                    yield from_block(row["block"])

        counts = total(iter_partial_counts(), empty_counts)
        stats, blocks = write(stats_row["shard"], counts)
        stats_row["figures"] = [*map(int, stats), *stats_row["figures"]]
        yield pa.RecordBatch.from_pylist([stats_row], _ARROW_BLOCK_SCHEMA)
        yield _blocks_to_batch(blocks)

    return rows.repartitionById(table.shards, "shard").mapInArrow(
        reduce_shard, _BLOCK_SCHEMA
    )


def _partition_counts(counts: Counts, table: HashArrays) -> Blocks:
    return to_blocks(counts, table.shard_of(row_hashes(counts.keys)))


def _blocks_to_batch(blocks: Blocks) -> pa.RecordBatch:
    rows = [{"shard": shard, "block": block} for shard, block in blocks]
    return pa.RecordBatch.from_pylist(rows, _ARROW_BLOCK_SCHEMA)


def _collect_totals(rows: DataFrame) -> list[int]:
    """Run the counting job and sum its statistics, collecting one small row per shard."""
    shard_stats = (
        checkpoint_and_release(rows.select("figures")).toArrow()["figures"].to_pylist()
    )
    return [sum(column) for column in zip(*shard_stats)]
