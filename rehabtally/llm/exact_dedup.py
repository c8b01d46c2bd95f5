"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass finds candidate duplicate hashes. The second shuffles only the rows with those hashes
and compares them by SHA-256; all other rows skip the shuffle.

Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated as
the empty string. The smallest id in each group is kept, with null ids ordered last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from rehabtally.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from rehabtally.llm.columns import SPACE, null_to_empty, unwrap_rows, wrap_rows
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.session import checkpoint

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = rf"{SPACE}(?:{SPACE}+|(?<!\x20))"


def text_digest(text: Column | str) -> Column:
    return sha2(regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE, " "), 256)


def mark_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the id, keep_id, group_size, kept flag and text_sha256 for each input row.

    Rows with the same id and text each count towards group_size and get the same kept flag.
    """
    digests_df = checkpoint(
        docs_df.select(col(id_col).alias("id"), text_digest(text_col).alias("key"))
    )
    candidates_df, unique_df = _split_duplicate_candidates(digests_df, max_filter_bytes)
    groups_df = candidates_df.groupBy("key").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns({"keep_id": col("id"), "group_size": lit(1)})
    return singletons_df.unionByName(
        join_lookups(candidates_df, Lookup.of(groups_df, ["key"]))
    ).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("key").alias("text_sha256"),
    )


def drop_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per group with all its columns unchanged."""
    wrapped_df = wrap_rows(
        docs_df, key=text_digest(text_col), rank=dedup_sort_key(id_col, text_col)
    )
    candidates_df, unique_df = _split_duplicate_candidates(wrapped_df, max_filter_bytes)
    return unwrap_rows(unique_df.unionByName(keep_first_per_key(candidates_df)))


def dedup_sort_key(id_col: str, text_col: str) -> Column:
    """Build a sort key that ranks the row to keep first. Tied rows have the same id and text."""
    return struct(
        isnull(id_col).alias("no_id"), id_col, xxhash64(text_col).alias("spelling")
    )


def keep_first_per_key(df: DataFrame) -> DataFrame:
    """Keep the lowest-ranked (row, key, rank) record per key, with map-side partial aggregation."""
    first_row = min_by("row", "rank").alias("row")
    return df.groupBy("key").agg(first_row, F.min("rank").alias("rank"))


def _split_duplicate_candidates(
    df: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    hash_col = xxhash64("key")
    return BloomFilter.of_repeats(df, hash_col, max_filter_bytes).split(df, hash_col)
