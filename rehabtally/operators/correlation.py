"""Pearson and Spearman correlations, computed on pairwise-complete rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    posexplode,
    regr_count,
    sqrt,
    struct,
    try_divide,
    when,
)

from rehabtally.functions.stats import clip_correlation, pearson_r
from rehabtally.operators.lookup import join_lookups
from rehabtally.operators.ranking import build_midrank_lookup
from rehabtally.operators.reshape import (
    to_comparable_value,
    count_row_occurrences,
    drop_nulls,
    literal_array,
    create_literal_table,
)
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint, run_in_parallel

Pair = tuple[str, str]


def linear_correlations(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return column_a, column_b, n and Pearson's r per group and pair, using one aggregation."""
    grouped = _group_by_pair(
        _select_numeric_columns(df, pairs, by),
        by,
        {(a, b): {"x": a, "y": b} for a, b in pairs},
    )
    return grouped.agg(*_pearson_aggregates()).select(
        *by, *_pair_names(pairs), "n", "r"
    )


def rank_correlations(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()
) -> DataFrame:
    """Return the output of :func:`linear_correlations` with Spearman's rho added.

    Duplicate rows are pre-aggregated, so a frequent pair of values is joined to its ranks once. A
    column is ranked once per pair, over the rows where the other column is non-null, but all its
    rankings come from one frequency table and one join. ``df`` is scanned twice.
    """
    rank_weights: dict[str, dict[str, Column]] = {}
    for a, b in pairs:
        for column, other_col in ((a, b), (b, a)):
            weight = when(col(other_col).isNotNull(), col("n")).otherwise(0)
            rank_weights.setdefault(column, {})[
                _rank_column_name(column, other_col)
            ] = weight
    counts_df = checkpoint(
        count_row_occurrences(_select_numeric_columns(df, pairs, by))
    )
    lookup_builders = (
        partial(build_midrank_lookup, counts_df, column, rank_weights[column], by)
        for column in rank_weights
    )
    ranked_df = join_lookups(
        counts_df, *run_in_parallel(df.sparkSession, *lookup_builders)
    )
    pair_aliases = {
        (a, b): {"i": _rank_column_name(a, b), "j": _rank_column_name(b, a), "n": "n"}
        for a, b in pairs
    }
    aggregated_df = _group_by_pair(ranked_df, by, pair_aliases).agg(
        _weighted_spearman_rho().alias("rho")
    )
    spearman_df = aggregated_df.select(*by, *_pair_names(pairs), "rho")
    return linear_correlations(df, pairs, by).join(
        spearman_df, [*by, "column_a", "column_b"]
    )


def correlation_from_tally(frequencies: FrequencyTable, other_col: str) -> DataFrame:
    """Compute Pearson's r per group between the value and the column the counts are split by."""
    x = col("value")
    y = col(other_col)
    n = col("n")
    totals = frequencies.filter(y.isNotNull()).with_totals(
        _n=F.sum(n), _x=F.sum(n * x), _y=F.sum(n * y)
    )
    dx = x - col("_x") / col("_n")
    dy = y - col("_y") / col("_n")
    r = try_divide(F.sum(n * dx * dy), sqrt(F.sum(n * dx * dx) * F.sum(n * dy * dy)))
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return totals.summarize(r=when(is_defined, clip_correlation(r)))


def _rank_column_name(column: str, other_col: str) -> str:
    return f"rank_of_{column}_with_{other_col}"


def _select_numeric_columns(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str]
) -> DataFrame:
    columns = dict.fromkeys(column for pair in pairs for column in pair)
    return drop_nulls(df, by).select(
        *by, *(to_comparable_value(df, column) for column in columns)
    )


def _weighted_spearman_rho() -> Column:
    """Build an aggregate for the correlation of the midranks i and j, weighted by the count n.

    Both have mean (N + 1) / 2, so their covariances can be computed in a single pass.
    """
    i, j = col("i"), col("j")
    n = when((i + j).isNotNull(), col("n"))
    mean_correction = F.sum(n) * F.pow((F.sum(n) + 1) / 2, 2)
    s_ij, s_ii, s_jj = (
        F.sum(n * a * b) - mean_correction for a, b in ((i, j), (i, i), (j, j))
    )
    paired_ranks = (when(n.isNotNull(), rank) for rank in (i, j))
    i_varies, j_varies = (F.min(rank) < F.max(rank) for rank in paired_ranks)
    return when(
        i_varies & j_varies, clip_correlation(try_divide(s_ij, sqrt(s_ii * s_jj)))
    )


def _pearson_aggregates() -> list[Column]:
    return [regr_count("y", "x").alias("n"), pearson_r(col("x"), col("y")).alias("r")]


def _group_by_pair(
    df: DataFrame, by: Sequence[str], pair_aliases: Mapping[Pair, dict[str, str]]
) -> GroupedData:
    """Explode each row once per pair, alias that pair's columns, and group by ``by`` and pair.

    One narrow aggregation then handles any number of pairs and stays within codegen limits.
    """
    if not by:
        # An all-null row does not affect the aggregates, but gives each pair a result on empty input.
        df = df.unionByName(
            create_literal_table(df.sparkSession, _blank=[0]), allowMissingColumns=True
        )
    structs = (
        struct(*(col(c).alias(alias) for alias, c in aliases.items()))
        for aliases in pair_aliases.values()
    )
    exploded_df = df.select(*by, posexplode(array(*structs)).alias("_pair", "_columns"))
    return exploded_df.select(*by, "_pair", "_columns.*").groupBy(*by, "_pair")


def _pair_names(pairs: Sequence[Pair]) -> list[Column]:
    names_a, names_b = zip(*dict.fromkeys(pairs))
    return [
        get(literal_array(names_a, "string"), "_pair").alias("column_a"),
        get(literal_array(names_b, "string"), "_pair").alias("column_b"),
    ]
