"""Exact row ranking for tables of any size, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import drop_nulls
from rehabtally.operators.tally import FrequencyTable


def build_midrank_lookup(
    df: DataFrame,
    column: str,
    rank_weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> Lookup:
    """Build a lookup from each value of ``column`` to its ascending rank, averaging tied ranks.

    ``rank_weights`` maps each rank column name to the number of times a row counts in that
    ranking, so that several rankings of a column share one pass and one sort.
    """
    counts = (
        drop_nulls(df, [*by, column])
        .groupBy(*by, col(column).alias("value"))
        .agg(*(F.sum(weight).alias(name) for name, weight in rank_weights.items()))
    )
    below_columns = {f"below_{name}": col(name) for name in rank_weights}
    ranks = {name: col(f"below_{name}") + (col(name) + 1) / 2 for name in rank_weights}
    return (
        FrequencyTable.from_counts(counts, by)
        .with_sums_below(**below_columns)
        .lookup(column, **ranks)
    )


def with_midranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_rank`` for each column: 1, 2, 2, 5 rank as 1, 2.5, 2.5, 4; nulls stay null.

    ``df`` is scanned once per column and once for the join, so it should be materialized first.
    """
    lookups = (build_midrank_lookup(df, c, {f"{c}_rank": lit(1)}, by) for c in columns)
    return join_lookups(df, *lookups).select(
        *df.columns, *(f"{c}_rank" for c in columns)
    )


def with_competition_rank(
    df: DataFrame, score: Column, rank_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each row as 1 plus the count of lower-scoring rows in its group. Ties share a rank."""
    scored = FrequencyTable.from_counts(df.withColumn("_score", score), by)
    score_counts = scored.margin(col("_score"), weight=lit(1)).with_sums_below(
        below=col("n")
    )
    ranks = score_counts.lookup("_score", **{rank_column: col("below") + 1})
    return join_lookups(scored.rows, ranks).select(*df.columns, rank_column)
