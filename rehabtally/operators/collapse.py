"""Reduce duplicate and conflicting rows to one row per key.

Small groups are shuffled once and aggregated directly. For large groups, the mode is found by
counting (key, value) pairs and then selecting the highest count. Both steps use map-side partial
aggregation and keep constant state per group, whereas Spark's ``mode`` holds all distinct values
of a group in the memory of one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType

from rehabtally.functions.stats import most_frequent
from rehabtally.operators.grouping import PartitionedGroups, repartition_small_groups
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import (
    get_columns_of_type,
    count_row_occurrences,
    drop_nulls,
)
from rehabtally.session import checkpoint


def collapse(
    df: DataFrame,
    keys: Sequence[str],
    count_as: str | None = None,
    large_groups: bool = False,
    dealt: PartitionedGroups | None = None,
) -> DataFrame:
    """Return one row per key with the mean of numeric columns and the mode of string columns.

    Columns are aggregated independently and nulls are ignored. Ties resolve to the smallest
    string. Rows with a null key are dropped, and so are columns of other types.
    Set ``large_groups`` when most rows belong to large groups, to skip sampling the group sizes.
    ``dealt`` may hold ``df`` already partitioned by a subset of the keys, which avoids the shuffle.
    """
    numeric_cols = get_columns_of_type(df, NumericType, exclude=keys)
    string_cols = get_columns_of_type(df, StringType, exclude=keys)
    valid_df = drop_nulls(df, keys)
    if len(string_cols) > 1 and not large_groups:
        projected_df = df.select(*keys, *numeric_cols, *string_cols)
        small_groups_df, large_groups_df = (
            dealt.refined(keys)
            if dealt
            else repartition_small_groups(projected_df, keys)
        )
        result_df = _collapse_small_groups(
            small_groups_df, keys, numeric_cols, string_cols
        )
        if large_groups_df is not None:
            result_df = result_df.unionByName(
                _means_and_modes(large_groups_df, keys, numeric_cols, string_cols)
            )
    elif string_cols:
        result_df = _means_and_modes(valid_df, keys, numeric_cols, string_cols)
    else:
        means = (avg(name).alias(name) for name in numeric_cols)
        result_df = valid_df.groupBy(*keys).agg(count("*").alias("_rows"), *means)
    return (
        result_df.withColumnRenamed("_rows", count_as)
        if count_as
        else result_df.drop("_rows")
    )


def _collapse_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    string_cols: Sequence[str],
) -> DataFrame:
    """Aggregate like :func:`_means_and_modes`, for groups small enough for ``collect_list``."""
    aggregated_df = df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        *(avg(col(name).cast("double")).alias(name) for name in numeric_cols),
        *(sort_array(collect_list(name)).alias(name) for name in string_cols),
    )
    return aggregated_df.withColumns(
        {name: _sorted_array_mode(col(name)) for name in string_cols}
    )


def _sorted_array_mode(sorted_values: Column) -> Column:
    """Return the mode of a sorted array, or null if it is empty. Ties resolve to the first value."""
    first = get(sorted_values, 0)

    def make_state(
        last_value: Column, run_length: Column, mode: Column, mode_count: Column
    ) -> Column:
        fields = {
            "last": last_value,
            "run": run_length,
            "best": mode,
            "most": mode_count,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def update_state(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["last"], acc["run"] + 1).otherwise(1)
        mode = when(run_length > acc["most"], value).otherwise(acc["best"])
        return make_state(value, run_length, mode, greatest(run_length, acc["most"]))

    first_covers_half = first == get(
        sorted_values, shiftright(size(sorted_values) - 1, 1)
    )
    final_state = aggregate(
        sorted_values, make_state(first, lit(0), first, lit(0)), update_state
    )
    return when(first_covers_half, first).otherwise(final_state["best"])


def _means_and_modes(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    string_cols: Sequence[str],
) -> DataFrame:
    """Compute numeric means and string modes per key, reading and cleaning the input once.

    All string columns are unpivoted and counted together. The first one keeps its nulls, so its
    entries cover each input row exactly once and carry the partial sums for the means.
    """
    col_index = col("_slot")
    string_value = col("_text")
    row_count = col("_rows")
    is_first_col = col_index == 0

    def sum_partials(name: str) -> Column:
        return F.sum(when(is_first_col, col(name)))

    counts_df = (
        df.select(
            *keys,
            *numeric_cols,
            posexplode(array(*string_cols)).alias("_slot", "_text"),
        )
        .filter(is_first_col | string_value.isNotNull())
        .withColumns(
            {
                name: when(is_first_col, col(name).cast("double"))
                for name in numeric_cols
            }
        )
        .groupBy(*keys, col_index, string_value)
        .agg(
            count("*").alias("_rows"),
            *(F.sum(name).alias(f"_sum_{name}") for name in numeric_cols),
            *(count(name).alias(f"_n_{name}") for name in numeric_cols),
        )
    )
    return counts_df.groupBy(*keys).agg(
        sum_partials("_rows").alias("_rows"),
        *(
            try_divide(sum_partials(f"_sum_{name}"), sum_partials(f"_n_{name}")).alias(
                name
            )
            for name in numeric_cols
        ),
        *(
            most_frequent(when(col_index == i, string_value), row_count).alias(name)
            for i, name in enumerate(string_cols)
        ),
    )


def mode_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the mode of a column and its frequency statistics for each non-null key.

    Returns n_rows, the distinct value count (n_values), the mode (usual_value), and the number of
    rows that hold the mode (n_usual) or another non-null value (n_other).
    """
    return mode_stats_from_counts(
        count_row_occurrences(df.select(*keys, column)), keys, column
    )


def mode_stats_from_counts(
    counts_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute :func:`mode_stats` from a table with one row per key and value and its count ``n``."""
    non_null_count = when(col(column).isNotNull(), col("n")).otherwise(0)
    grouped = drop_nulls(counts_df, keys).groupBy(*keys)
    return grouped.agg(
        F.sum("n").alias("n_rows"),
        count(column).alias("n_values"),
        most_frequent(col(column), col("n")).alias("usual_value"),
        F.max(non_null_count).alias("n_usual"),
        (F.sum(non_null_count) - F.max(non_null_count)).alias("n_other"),
    )


def keep_first(
    df: DataFrame, subset: Sequence[str], order: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the row with the smallest ``order``. Nulls compare equal."""
    other_cols = [name for name in df.columns if name != order and name not in subset]
    aggregates = [F.min(order).alias(order), count("*").alias("_rows")]
    if other_cols:
        aggregates.append(min_by(struct(*other_cols), order).alias("_first"))
    output_cols = [
        col("_first")[c].alias(c) if c in other_cols else col(c) for c in df.columns
    ]
    if count_as:
        output_cols.append(col("_rows").alias(count_as))
    return df.groupBy(*subset).agg(*aggregates).select(*output_cols)


def keep_first_per_value(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order: str,
    min_distinct: int = 1,
    dealt: PartitionedGroups | None = None,
) -> DataFrame:
    """Return the first row per key and value of ``column``, treating null as its own value.

    Only keys with at least ``min_distinct`` distinct non-null values are kept. See
    :func:`collapse` for ``dealt``.
    """
    small_groups_df, large_groups_df = (
        dealt.refined(keys) if dealt else repartition_small_groups(df, keys)
    )
    deduped_df = keep_first(small_groups_df, [*keys, column], order)
    counts_df = deduped_df.withColumn(
        "_values", count(column).over(Window.partitionBy(*keys))
    )
    filtered_df = counts_df.filter(col("_values") >= min_distinct).drop("_values")
    if large_groups_df is None:
        return filtered_df
    return filtered_df.unionByName(
        _keep_first_for_large_groups(large_groups_df, keys, column, order, min_distinct)
    )


def _keep_first_for_large_groups(
    df: DataFrame, keys: Sequence[str], column: str, order: str, min_distinct: int
) -> DataFrame:
    deduped_df = checkpoint(keep_first(df, [*keys, column], order))
    distinct_counts_df = deduped_df.groupBy(*keys).agg(count(column).alias("_values"))
    excluded_keys_df = distinct_counts_df.filter(col("_values") < min_distinct).select(
        *keys
    )
    return join_lookups(
        deduped_df, Lookup.of(excluded_keys_df, keys), how="left_anti"
    ).select(*df.columns)
