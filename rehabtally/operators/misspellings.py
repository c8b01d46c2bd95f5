"""Spelling suggestions that map each likely misspelled name to a more frequent name.

Two names are neighbours if their edit distance is 1 and they contain the same digit sequences.
Names are never compared pairwise. Neighbours share a wildcard pattern, formed by replacing one
character with a wildcard or inserting one, so finding the most frequent name per pattern is enough.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    explode,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    struct,
    unhex,
    when,
    xxhash64,
)

from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.session import checkpoint, checkpoint_state, get_shuffle_partitions


def suggest_spellings(counts: DataFrame) -> DataFrame:
    """Return each name's ``suggested`` spelling and the total count of its group (``n_merged``).

    ``counts`` must hold distinct, non-null (name, n) rows. A name's parent is its most frequent
    neighbour, provided that neighbour is more frequent than the name itself. Ties go to the name
    that sorts first. The suggestion is the root of the parent chain.
    """
    names = checkpoint(counts.toDF("name", "n").withColumn("id", unhex(md5("name"))))
    roots = _resolve_roots(_build_parent_pointers(names))
    suggestions = join_lookups(names, roots).withColumn(
        "suggested", coalesce("suggested", "name")
    )
    merged_counts = suggestions.groupBy("suggested").agg(F.sum("n").alias("n_merged"))
    with_totals = join_lookups(suggestions, Lookup.of(merged_counts, ["suggested"]))
    return with_totals.select("name", "n", "suggested", "n_merged")


def _build_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Encode each pattern as hashes of the name's digits and of the wildcard's prefix and suffix.

    The prefix and suffix hashes are cumulative XORs, so the cost is linear in the name length.
    """
    digits_hash = xxhash64(regexp_extract_all("name", lit("[0-9]+"), 0)).alias("digits")
    characters = array_append(regexp_extract_all("name", lit("(?s)."), 0), "")
    repartitioned = names.repartition(get_shuffle_partitions(names.sparkSession), "id")
    annotated = repartitioned.select("*", digits_hash, length("name").alias("length"))
    exploded = annotated.select(
        "*", posexplode(characters).alias("place", "letter")
    ).drop("name")
    offset_from_end = col("length") - col("place")
    left_hash = xxhash64("place", "letter")
    right_hash = when(
        offset_from_end > 0, xxhash64(offset_from_end, "letter")
    ).otherwise(0)
    running_window = Window.partitionBy("id").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(left_hash).over(running_window).bitwiseXOR(left_hash)
    suffix_hash = (
        bit_xor(right_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(right_hash).over(running_window))
    )
    hashed = exploded.withColumns({"before": prefix_hash, "after": suffix_hash})
    suffix_variants = array_distinct(
        array("after", col("after").bitwiseXOR(right_hash))
    )
    return hashed.select(
        "id", "n", "digits", "before", explode(suffix_variants).alias("after")
    )


def _build_parent_pointers(names: DataFrame) -> DataFrame:
    """Map each name to its most frequent neighbour, if that is more frequent than the name itself.

    Names that share a pattern differ in one character, so the alphabet size bounds each window.
    """
    pattern_window = Window.partitionBy("digits", "before", "after")
    count_bounds = {
        "most": F.max("n").over(pattern_window),
        "least": F.min("n").over(pattern_window),
    }
    candidates = checkpoint(
        _build_wildcard_patterns(names).withColumns(count_bounds).filter("least < most")
    )
    most_frequent = F.min(struct(-col("n"), "name")).over(pattern_window)
    edges = (
        candidates.join(names.drop("n"), "id")
        .withColumn("leader", most_frequent)
        .filter("n < most")
    )
    return edges.groupBy("name").agg(F.min("leader")["name"].alias("suggested"))


def _resolve_roots(pointers: DataFrame) -> Lookup:
    """Resolve each name to its root by pointer jumping, which halves every chain per iteration."""
    while True:
        parents = Lookup.of(pointers, ["name"])
        grandparents = Lookup(
            parents.table.toDF("suggested", "next"), ["suggested"], parents.size
        )
        joined = checkpoint_state(join_lookups(parents.table, grandparents))
        if joined.filter(col("next").isNotNull()).isEmpty():
            return parents
        pointers = joined.select(
            "name", coalesce("next", "suggested").alias("suggested")
        )
