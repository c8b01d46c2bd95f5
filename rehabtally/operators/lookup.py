"""Many-to-one joins that check table size before broadcasting and salt hot keys to avoid skew."""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from rehabtally.operators.reshape import get_columns_of_type
from rehabtally.session import (
    get_broadcast_threshold,
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8
_SAMPLE_FRACTION = 0.01
_HOT_KEY_FRACTION = 0.002
_MAX_SALTS = 512
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_MAX_FILTER_WORDS = 1 << 21


class TableSize(NamedTuple):
    """The size of a table of numeric and string columns, or an upper bound on it."""

    rows: int
    text_bytes: int


def measure_size(df: DataFrame) -> TableSize:
    """Count the rows of a table and the bytes in its string columns."""
    return TableSize(*df.agg(*_size_aggregates(df)).first())


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, TableSize]:
    """Checkpoint a table and compute its size (see :func:`measure_size`) in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, *_size_aggregates(df))
    return checkpointed, TableSize(*metrics)


def _size_aggregates(df: DataFrame) -> list[Column]:
    lengths = (
        zeroifnull(F.sum(octet_length(c))) for c in get_columns_of_type(df, StringType)
    )
    return [count("*"), sum(lengths, lit(0))]


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with at most one row per join key.

    ``frequencies`` optionally holds the keys with their expected frequency ``n``.
    """

    table: DataFrame
    keys: Sequence[str]
    size: TableSize
    frequencies: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup by checkpointing ``table`` and measuring its size."""
        checkpointed, size = checkpoint_with_size(table)
        return cls(checkpointed, keys, size)

    def keys_only(self) -> Self:
        """Return a lookup with only the key columns, for a semi or anti join."""
        keys_df = self.table.select(*self.keys)
        text_bytes = (
            self.size.text_bytes if get_columns_of_type(keys_df, StringType) else 0
        )
        return type(self)(keys_df, self.keys, TableSize(self.size.rows, text_bytes))

    @property
    def fits_broadcast(self) -> bool:
        row_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(self.table.columns)
        total_bytes = self.size.rows * row_bytes + self.size.text_bytes
        return total_bytes <= get_broadcast_threshold(self.table.sparkSession)


def join_lookups(df: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to ``df`` with a left, inner, semi or anti join.

    A lookup within the session's broadcast threshold is broadcast. A larger one uses a shuffle
    join that salts the hot keys found in a sample of ``df``. A stream cannot be sampled, so the
    lookup's frequencies are used instead. Both only affect load balancing, never the result.
    """
    shuffle_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
    hot_hashes = _find_hot_key_hashes(df, shuffle_lookups)
    if shuffle_lookups:
        df = _with_salt_hash(df)
    for lookup in lookups:
        df = _join_lookup(df, lookup, hot_hashes, how)
    return df.drop("_draw") if shuffle_lookups else df


def join_lookups_sparse_keys(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join like :func:`join_lookups`, optimized for join keys that are mostly null.

    ``df`` is scanned once per lookup. A row skips all joins before the first one it has a key for,
    and a row with no keys is never shuffled. Pass the lookup that most rows need last.
    """
    keyed = df.filter(reduce(operator.or_, map(_has_join_key, lookups)))
    hot_hashes = _find_hot_key_hashes(
        keyed, [lookup for lookup in lookups if not lookup.fits_broadcast]
    )
    joined = None
    for lookup in lookups:
        to_join = _with_salt_hash(df.filter(_has_join_key(lookup)))
        df = df.filter(~_has_join_key(lookup))
        if joined is not None:
            to_join = joined.unionByName(to_join, allowMissingColumns=True)
        joined = _join_lookup(to_join, lookup, hot_hashes, "left")
    return joined.drop("_draw").unionByName(df, allowMissingColumns=True)


def join_lookup_prefiltered(
    df: DataFrame, lookup: Lookup, how: str = "left"
) -> DataFrame:
    """Join like :func:`join_lookups`, optimized for a materialized ``df`` where few rows match.

    Rows ruled out by a Bloom filter are not shuffled.
    """
    if lookup.fits_broadcast:
        return join_lookups(df, lookup, how=how)
    candidates, unmatched = split_by_bloom_filter(
        df, lookup.table.select(*lookup.keys), lookup.size.rows
    )
    joined = join_lookups(candidates, lookup, how=how)
    keep_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    The Bloom filter is sized for about ``num_keys`` keys, up to a cap, and broadcast as a table of
    64-bit words. Exceeding its capacity only adds false positives. If broadcasting is disabled,
    all rows are candidates.
    """
    if get_broadcast_threshold(df.sparkSession) < 0:
        return df, df.limit(0)
    key_hash = xxhash64(*keys_df.columns)
    mask = lit(0)
    word_index = pmod(
        shiftright(key_hash, 32), min(num_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    )
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    cast_keys = _cast_join_keys(df, keys_df, keys_df.columns)
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(
        broadcast(checkpoint(bloom_filter)), word_index == col("_word"), "left"
    )
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return tuple(
        joined.filter(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )


def _has_join_key(lookup: Lookup) -> Column:
    return reduce(operator.and_, (col(key).isNotNull() for key in lookup.keys))


def _join_lookup(
    df: DataFrame, lookup: Lookup, hot_hashes: Iterator[list[int]], how: str
) -> DataFrame:
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.table), list(lookup.keys), how)
    return _salted_join(df, lookup, next(hot_hashes), how)


def _find_hot_key_hashes(
    df: DataFrame, lookups: Sequence[Lookup]
) -> Iterator[list[int]]:
    if df.isStreaming:
        return (_get_expected_hot_key_hashes(df, lookup) for lookup in lookups)
    return iter(_sample_hot_key_hashes(df, lookups))


def _sample_hot_key_hashes(
    df: DataFrame, lookups: Sequence[Lookup]
) -> Sequence[list[int]]:
    """Return the hashes of up to 1 / _HOT_KEY_FRACTION frequent keys per lookup, in one scan."""
    if not lookups:
        return []
    hashes = (
        xxhash64(*lookup.keys).alias(f"key{n}") for n, lookup in enumerate(lookups)
    )
    sample = df.select(*hashes).sample(_SAMPLE_FRACTION, seed=0)
    return sample.freqItems(sample.columns, _HOT_KEY_FRACTION).first()


def _get_expected_hot_key_hashes(df: DataFrame, lookup: Lookup) -> list[int]:
    if lookup.frequencies is None:
        return []
    counts = _cast_join_keys(df, lookup.frequencies, lookup.keys)
    top_keys = counts.orderBy(desc("n"), *lookup.keys).limit(
        round(1 / _HOT_KEY_FRACTION)
    )
    return [
        key_hash for (key_hash,) in top_keys.select(xxhash64(*lookup.keys)).collect()
    ]


def _cast_join_keys(
    reference_df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return table.withColumns(
        {key: col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )


def _get_num_salts(df: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)


def _with_salt_hash(df: DataFrame) -> DataFrame:
    """Compute each row's salt (``_draw``) once, so no column is shuffled just to be rehashed."""
    return df.withColumn("_draw", pmod(_salt_hash(df), lit(_get_num_salts(df))))


def _salt_hash(df: DataFrame) -> Column:
    """Return the row hash plus the partition ID. This spreads out even duplicate rows, and a
    retried task still sends each row to the same partition."""
    return F.hash(*df.columns).cast("long") + spark_partition_id()


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_hashes: list[int], how: str
) -> DataFrame:
    """Join with hot keys salted by ``_draw`` and their lookup rows replicated for every salt."""
    is_hot = xxhash64(*lookup.keys).isin(hot_hashes)
    num_salts = _get_num_salts(df)
    # Always salt null keys: they never match, and the frequencies cannot predict their row count.
    row_salt = when(is_hot | ~_has_join_key(lookup), col("_draw")).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    replicated = _cast_join_keys(df, lookup.table, lookup.keys).withColumn(
        "_salt", lookup_salts
    )
    salted = df.withColumn("_salt", row_salt)
    return salted.join(replicated.hint("merge"), [*lookup.keys, "_salt"], how).drop(
        "_salt"
    )
