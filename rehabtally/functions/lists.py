"""Comma-separated list parsing. Whitespace and duplicate handling differs by function."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_count,
    split,
)

from rehabtally.functions.text import normalize_text


def split_items(text: Column, if_null: str | None = None) -> Column:
    """Split on commas, preserving whitespace, empty items and duplicates.

    Null input yields ``[if_null]`` if set. Otherwise it stays null, so ``explode`` drops the row.
    """
    return split(text if if_null is None else coalesce(text, lit(if_null)), ",")


def count_items(text: Column) -> Column:
    """Count non-blank items, including duplicates. Null input yields 0."""
    non_blank_pattern = lit(r"[^,\p{IsWhite_Space}][^,]*")
    return coalesce(regexp_count(text, non_blank_pattern), lit(0)).cast("bigint")


def distinct_items(text: Column) -> Column:
    """Return distinct non-empty items without trimming or normalizing. Null input yields ``[]``."""
    return _distinct_non_empty(split_items(text, if_null=""))


def normalized_items(text: Column) -> Column:
    """Return distinct non-empty items, normalized first to deduplicate spelling variants."""
    return _distinct_non_empty(split(coalesce(normalize_text(text), lit("")), " ?, ?"))


def _distinct_non_empty(items: Column) -> Column:
    return array_distinct(array_remove(items, ""))
