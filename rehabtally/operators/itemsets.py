"""Indicator encoding and co-occurrence counts for columns that hold a set of items per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint, get_shuffle_partitions

_ITEMS_PER_CHUNK = 32


def multi_hot_encode(
    df: DataFrame, keys: Sequence[str], items_column: str
) -> DataFrame:
    """Encode each row's distinct items as sparse 0/1 indicators over the sorted vocabulary.

    ``keys`` uniquely identify a row. Returns the sorted ``item_names``, the nonzero indices
    (``slots``) and the vocabulary size (``width``). The vocabulary stays distributed, so it can be
    arbitrarily large.
    """
    exploded = checkpoint(df.select(*keys, items_column)).select(
        *keys, explode_outer(items_column).alias("item")
    )
    vocabulary = FrequencyTable.of(exploded, "item").with_sums_below(slot=lit(1))
    return (
        join_lookups(exploded, vocabulary.lookup("item", slot=col("slot")))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("item")).alias("item_names"),
            sort_array(collect_list("slot")).alias("slots"),
        )
        .withColumn("width", lit(vocabulary.size.rows).cast("bigint"))
    )


def with_indicator_columns(
    df: DataFrame, items_column: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Add a 0/1 indicator column, named after the item, for each item in ``vocabulary``."""
    flags = (
        coalesce(array_contains(items_column, item), lit(False)) for item in vocabulary
    )
    return df.select(
        "*", *(flag.cast("int").alias(item) for flag, item in zip(flags, vocabulary))
    )


def count_frequent_item_pairs(
    baskets: DataFrame, min_rows: int, split_by: Sequence[str]
) -> DataFrame:
    """Count the rows that contain both item_a and item_b, grouped by ``split_by``.

    ``baskets`` is a materialized table with a unique ``basket`` ID, distinct ``items``, and the
    number of rows ``n`` that the basket represents. An item in fewer than ``min_rows`` rows cannot
    be in a pair that reaches ``min_rows``, so it is pruned first. Large baskets are split into
    chunks to spread pair generation across tasks.
    """
    exploded = baskets.select("basket", *split_by, "n", explode("items").alias("item"))
    support = exploded.groupBy("item").agg(F.sum("n").alias("n"))
    frequent_items = Lookup.of(
        support.filter(col("n") >= min_rows).select("item"), ["item"]
    )
    pruned = (
        join_lookups(exploded, frequent_items, how="left_semi")
        .groupBy("basket", *split_by, "n")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
    )
    chunk_starts = sequence(lit(1), size("items") - 1, lit(_ITEMS_PER_CHUNK))
    chunks = (
        pruned.withColumn("start", explode(chunk_starts))
        .withColumn("items", F.slice("items", col("start"), size("items")))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "basket", "start")
    )
    item_a = posexplode(F.slice("items", 1, _ITEMS_PER_CHUNK)).alias("index", "item_a")
    item_b = explode(F.slice("items", col("index") + 2, size("items")))
    return (
        chunks.select("*", item_a)
        .withColumn("item_b", item_b)
        .groupBy(*split_by, "item_a", "item_b")
        .agg(F.sum("n").alias("n"))
    )
