"""Measure the association between categorical columns of any cardinality."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import (
    count_row_occurrences,
    drop_nulls,
    create_literal_table,
    melt,
)
from rehabtally.session import checkpoint


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Cramér's V, with Bergsma's bias correction, for each pair of string columns.

    Also returns n, the cardinality of each column and chi2. Rows with a null in any of the columns
    are excluded. Only observed combinations are counted: with observed counts o and marginal
    totals a and b, chi2 is n * (sum(o^2 / (a * b)) - 1).
    """
    complete_df = drop_nulls(df.select(*columns), columns)
    pairs = list(combinations(columns, 2))
    marginals = Lookup.of(
        count_row_occurrences(melt(complete_df, columns)), ["column_name", "value"]
    )
    cardinalities = dict(marginals.table.groupBy("column_name").count().collect())

    def build_marginal_lookup(side: str) -> Lookup:
        join_keys = [f"feature_{side}", side]
        return Lookup(
            marginals.table.toDF(*join_keys, f"n_{side}"), join_keys, marginals.size
        )

    field_names = ("feature_a", "feature_b", "a", "b")
    field_values = ((lit(a), lit(b), col(a), col(b)) for a, b in pairs)
    structs = (
        struct(*(v.alias(name) for v, name in zip(row, field_names)))
        for row in field_values
    )
    contingency_df = checkpoint(
        count_row_occurrences(complete_df.select(inline(array(*structs))))
    )
    n, k_a, k_b = (col(name).cast("double") for name in ("n", "k_a", "k_b"))
    pair_stats_df = (
        join_lookups(
            contingency_df, build_marginal_lookup("a"), build_marginal_lookup("b")
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            F.sum("n").alias("n"),
            (F.sum(n / col("n_a") * n / col("n_b")) - 1).alias("phi2"),
        )
    )
    all_pairs_df = create_literal_table(
        df.sparkSession,
        feature_a=[a for a, _ in pairs],
        feature_b=[b for _, b in pairs],
        k_a=[cardinalities.get(a, 0) for a, _ in pairs],
        k_b=[cardinalities.get(b, 0) for _, b in pairs],
    )
    phi2 = when(col("phi2") < 0, 0.0).otherwise(col("phi2"))
    corrected_numerator = greatest(phi2 * (n - 1) - (k_a - 1) * (k_b - 1), lit(0.0))
    corrected_denominator = least((k_a - 1) * (n - k_a), (k_b - 1) * (n - k_b))
    return all_pairs_df.join(pair_stats_df, ["feature_a", "feature_b"], "left").select(
        "feature_a",
        "feature_b",
        zeroifnull("n").alias("n"),
        "k_a",
        "k_b",
        (n * phi2).alias("chi2"),
        sqrt(try_divide(corrected_numerator, corrected_denominator)).alias("cramers_v"),
    )
