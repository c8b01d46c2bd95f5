"""Bloom filters built from SQL aggregates, used to pre-filter rows before a shuffle.

Each hash maps to one 64-bit word and sets one bit in each of its 16-bit segments, so an insert or
a membership test touches a single word.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rehabtally.llm.columns import unwrap_rows, wrap_rows
from rehabtally.session import checkpoint

MAX_FILTER_BYTES = 128 << 20

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 2
_PAGE_BITS = 4
_PAGE_WORDS = 1 << _PAGE_BITS


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives.

    The filter is sized from its input count and capped at ``max_bytes`` to bound the broadcast.
    An overfull filter has more false positives, which adds shuffle but does not affect results.
    """

    pages: DataFrame
    n_pages: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a filter containing the hash of every row."""
        return cls._folded(_build_word_masks(df, hash_col), max_bytes)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a filter containing the hashes that may occur in more than one row.

        All rows are first inserted into a sparse, distributed filter. A duplicate hash sets no
        new bits, so only words missing at least one insertion's worth of bits are retained.
        """
        grouped = _build_word_masks(df, hash_col).groupBy("address")
        words_df = grouped.agg(
            bit_or("bits").alias("bits"), count("*").alias("insertions")
        )
        is_candidate = bit_count("bits") <= _BITS_PER_HASH * (col("insertions") - 1)
        return cls._folded(words_df.filter(is_candidate).drop("insertions"), max_bytes)

    @classmethod
    def _folded(cls, words_df: DataFrame, max_bytes: int) -> Self:
        masks_df = checkpoint(words_df)
        target_pages = masks_df.count() // (_HASHES_PER_WORD * _PAGE_WORDS)
        max_pages = max(1, max_bytes // (8 * _PAGE_WORDS))
        n_pages = 1 << min(target_pages.bit_length(), max_pages.bit_length() - 1)
        page, offset = _page_and_offset(col("address"), n_pages)
        word_masks = (
            when(offset == i, col("bits")).otherwise(0) for i in range(_PAGE_WORDS)
        )
        page_words = array(*map(bit_or, word_masks)).alias("_words")
        return cls(
            checkpoint(masks_df.groupBy(page.alias("_page")).agg(page_words)), n_pages
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without a shuffle."""
        address, mask = _word_address_and_mask(col("_hash"))
        page, offset = _page_and_offset(address, self.n_pages)
        joined_df = df.withColumn("_hash", hash_col).join(
            broadcast(self.pages), page == col("_page"), "left"
        )
        is_match = get("_words", offset).bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined_df.filter(cond).select(*df.columns) for cond in (is_match, ~is_match)
        )


def bloom_anti_join(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti join ``df`` with the single-column ``excluded_df``, shuffling only possible matches."""
    keys_df = excluded_df.toDF("key")
    hash_col = xxhash64("key")
    candidates_df, unmatched_df = BloomFilter.of(keys_df, hash_col).split(
        wrap_rows(df, key=key), hash_col
    )
    return unwrap_rows(
        unmatched_df.unionByName(candidates_df.join(keys_df, "key", "anti"))
    )


def _build_word_masks(df: DataFrame, hash_col: Column) -> DataFrame:
    address, mask = _word_address_and_mask(col("hash"))
    return df.select(hash_col.alias("hash")).select(
        address.alias("address"), mask.alias("bits")
    )


def _word_address_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return the word address for a hash and its bit mask within that word."""
    one = lit(1).cast("long")
    shifts = (
        16 * i + shiftright(hash_col, 4 * i).bitwiseAND(15)
        for i in range(_BITS_PER_HASH)
    )
    bits = (call_function("shiftleft", one, shift.cast("int")) for shift in shifts)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return shiftrightunsigned(hash_col, 4 * _BITS_PER_HASH), mask


def _page_and_offset(address: Column, n_pages: int) -> tuple[Column, Column]:
    page = shiftright(address, _PAGE_BITS).bitwiseAND(n_pages - 1)
    return page, address.bitwiseAND(_PAGE_WORDS - 1).cast("int")
