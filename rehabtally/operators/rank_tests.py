"""Kruskal-Wallis and Mann-Whitney tests with effect sizes, for many comparisons at once.

Values are ranked once per population, regardless of how many cohorts are tested against it. Ranks
are centred on zero, which reduces the tie corrections to the sum of squared centred ranks and
avoids catastrophic cancellation between large sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rehabtally.functions.stats import (
    SIGNIFICANCE_LEVEL,
    chi_square_p,
    is_significant,
    normal_p,
)
from rehabtally.operators.distribution import squared_deviations, with_moments
from rehabtally.operators.itemsets import count_frequent_item_pairs
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import (
    to_comparable_value,
    count_row_occurrences,
    drop_nulls,
    melt,
)
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint, get_shuffle_partitions

_POPULATION_TOTALS = ("total", "n_values", "value_squares", "rank_squares", "classes")
# Values are summed in buckets, within which their magnitudes differ by at most this many bits.
_MAGNITUDE_BUCKET_BITS = 20


def kruskal_wallis(
    df: DataFrame, column: str, level_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether ``column`` differs between levels in each group, treating null as a level.

    Returns n, the number of levels k, the tie-corrected statistic h, its p-value p, and the effect
    size epsilon_squared = (h - (k - 1)) / (n - 1), which may be negative. The last three are null
    if there are fewer than two levels or all values are equal.
    """
    freq_table = FrequencyTable.of(df, column, by, split_by=[level_column])
    ranks = _rank_population(freq_table.margin()).lookup("value", rank=col("rank"))
    n, rank = col("n"), col("rank")
    level_stats = (
        join_lookups(freq_table.rows, ranks)
        .groupBy(*by, level_column)
        .agg(
            F.sum(n).alias("n"),
            (F.pow(F.sum(n * rank), 2) / F.sum(n)).alias("explained"),
            F.sum(n * rank * rank).alias("rank_squares"),
        )
    )
    explained_ratio = try_divide(F.sum("explained"), F.sum("rank_squares"))
    results = level_stats.groupBy(*by).agg(
        zeroifnull(F.sum(n)).alias("n"),
        F.count("*").alias("k"),
        when(F.count("*") > 1, (F.sum(n) - 1) * explained_ratio).alias("h"),
    )
    h, dof = col("h"), col("k") - 1
    return results.withColumns(
        {"p": chi_square_p(h, dof), "epsilon_squared": try_divide(h - dof, n - 1)}
    )


def compute_cohort_effects(
    df: DataFrame, columns: Sequence[str], flag_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the rows where ``flag_column`` is true to all other rows, per group and column.

    Returns the size and mean of both cohorts, the Mann-Whitney U of the "without" cohort, its
    two-sided p-value (normal approximation with tie and continuity corrections), Cohen's d
    (positive if the "with" cohort has the larger mean) and whether the p-value is significant.
    """
    keys = [*by, "column_name"]
    counts = (
        drop_nulls(melt(df, columns, keep=[*by, flag_column]), [*by, "value"])
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"), count_if(flag_column).alias("n_with"))
    )
    return _compare_cohort_to_rest(FrequencyTable.from_counts(counts, keys))


def compute_item_effects(
    df: DataFrame, column: str, items: str, min_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compare ``column`` between the rows with and without each item, per group.

    ``items`` names an array column of distinct strings. Items in fewer than ``min_rows`` rows are
    excluded. Returns the same statistics as :func:`compute_cohort_effects`.
    """
    # Append a null sentinel item to every row, so the same pass counts the whole population.
    sentinel = array(lit(None).cast("string"))
    exploded = df.withColumn(
        "item", explode(coalesce(concat(items, sentinel), sentinel))
    )
    freq_table = FrequencyTable.of(exploded, column, by, split_by=["item"])
    population = freq_table.filter(col("item").isNull())
    return _compare_labelled_cohorts(
        population, drop_nulls(freq_table.rows, ["item"]), ["item"], min_rows
    )


def compute_item_pair_effects(
    df: DataFrame, column: str, items: str, min_rows: int
) -> DataFrame:
    """Like :func:`compute_item_effects`, but for rows that contain both item_a and item_b."""
    projected = df.select(
        to_comparable_value(df, column).alias("value"), sort_array(items).alias("items")
    )
    distinct_rows = count_row_occurrences(drop_nulls(projected, ["value"]))
    baskets = checkpoint(
        distinct_rows.withColumn("basket", monotonically_increasing_id())
    )
    population = FrequencyTable.from_counts(
        baskets.groupBy("value").agg(F.sum("n").alias("n"))
    )
    cohorts = count_frequent_item_pairs(baskets, min_rows, split_by=["value"])
    return _compare_labelled_cohorts(
        population, cohorts, ["item_a", "item_b"], min_rows
    )


def compute_level_pair_effects(
    df: DataFrame, column: str, level_column: str, min_rows: int
) -> DataFrame:
    """Compare ``column`` between every pair of levels that each have at least ``min_rows`` rows.

    level_a sorts first and is the "without" cohort; level_b is the "with" cohort. Input rows are
    never paired. Each level's frequency table is replicated to the comparisons that use it, so the
    cost scales with the output size rather than the input size.
    """
    freq_table = FrequencyTable.of(
        drop_nulls(df, [level_column]), column, split_by=[level_column]
    )
    levels = (
        freq_table.margin(col(level_column))
        .filter(col("n") >= min_rows)
        .with_totals(k=F.count("*"))
        .with_sums_below(own=lit(1))
    )
    level_id = col("own")
    other_id = col("other")
    n = col("n")
    counts = (
        join_lookups(
            freq_table.rows,
            levels.lookup(level_column, own=level_id, k=col("k")),
            how="inner",
        )
        .repartition(get_shuffle_partitions(df.sparkSession), level_id, "value")
        .withColumn("other", explode(sequence(lit(0), col("k") - 1)))
        .filter(level_id != other_id)
        .groupBy(
            least(level_id, other_id).alias("a"),
            greatest(level_id, other_id).alias("b"),
            "value",
        )
        .agg(
            F.sum(n).alias("n"),
            F.sum(when(level_id > other_id, n).otherwise(0)).alias("n_with"),
        )
    )
    effects = _compare_cohort_to_rest(FrequencyTable.from_counts(counts, ["a", "b"]))

    def build_name_lookup(side: str) -> Lookup:
        table = levels.rows.select(
            level_id.alias(side), col("value").alias(f"level_{side}")
        )
        return Lookup(table, [side], levels.size)

    stat_columns = effects.drop("a", "b").columns
    return join_lookups(effects, build_name_lookup("a"), build_name_lookup("b")).select(
        "level_a", "level_b", *stat_columns
    )


def with_fdr_significance(
    results: DataFrame, fdr: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add ``is_discovery``: whether a p-value is significant after multiple testing correction.

    Uses the Benjamini-Hochberg procedure to keep the false discovery rate at or below ``fdr``.
    """
    checkpointed = checkpoint(results)
    p = col("value")
    rank = col("below") + col("n")
    ranked = (
        FrequencyTable.of(checkpointed, "p")
        .with_totals(total=F.sum("n"))
        .with_sums_below(below=col("n"))
        .with_totals(cutoff=F.max(when(p <= fdr * rank / col("total"), p)))
    )
    flagged = join_lookups(
        checkpointed, ranked.lookup("p", is_discovery=p <= col("cutoff"))
    )
    return flagged.select(*results.columns, "is_discovery").fillna(
        False, "is_discovery"
    )


def effect_columns(without: str, with_: str) -> list[Column]:
    """Return a comparison's statistic columns, using the given cohort names as suffixes."""
    cohort_names = {"without": without, "with": with_}
    renamed = [
        col(f"{statistic}_{cohort}").alias(f"{statistic}_{name}")
        for statistic in ("n", "mean")
        for cohort, name in cohort_names.items()
    ]
    return [*renamed, *map(col, ("u", "p", "cohens_d", "significant"))]


def _rank_population(population: FrequencyTable) -> FrequencyTable:
    """Add each value's centred midrank and the population totals."""
    n, rank = col("n"), col("rank")
    return (
        with_moments(population)
        .with_sums_below(below=n)
        .with_columns(rank=col("below") + (n - col("total")) / 2)
        .with_totals(
            value_squares=squared_deviations(), rank_squares=F.sum(n * rank * rank)
        )
    )


def _magnitude_bucket() -> Column:
    return floor(log2(greatest(F.abs("value"), lit(1.0))) / _MAGNITUDE_BUCKET_BITS)


def _magnitude_aggregates(count: Column, magnitude: int) -> tuple[Column, Column]:
    """Return aggregates for the count and weighted sum of the values in one magnitude bucket."""
    count_in_bucket = when(_magnitude_bucket() == magnitude, count).otherwise(0)
    return F.sum(count_in_bucket), F.sum(count_in_bucket * col("value"))


def _rank_with_magnitude_totals(
    population: FrequencyTable,
) -> tuple[FrequencyTable, list[int]]:
    """Rank the population and add ``classes``, its totals per magnitude bucket (at most 52)."""
    [(observed,)] = population.rows.agg(collect_set(_magnitude_bucket())).collect()
    magnitudes = sorted({0, *observed})
    totals = {}
    buckets = []
    for magnitude in magnitudes:
        count_column = f"class_n_{magnitude}"
        sum_column = f"class_sum_{magnitude}"
        totals[count_column], totals[sum_column] = _magnitude_aggregates(
            col("n"), magnitude
        )
        buckets.append(
            struct(col(count_column).alias("n"), col(sum_column).alias("sum"))
        )
    ranked = _rank_population(population).with_totals(**totals)
    return ranked.with_columns(classes=array(*buckets)), magnitudes


def _compare_cohort_to_rest(counts: FrequencyTable) -> DataFrame:
    ranked, magnitudes = _rank_with_magnitude_totals(counts)
    return _compute_effects(ranked.rows, counts.keys, magnitudes)


def _compare_labelled_cohorts(
    population: FrequencyTable, cohorts: DataFrame, labels: Sequence[str], min_rows: int
) -> DataFrame:
    """Compare each labelled cohort's value counts with the rest of its population."""
    lookup_columns = {name: col(name) for name in ("n", "rank", *_POPULATION_TOTALS)}
    ranked, magnitudes = _rank_with_magnitude_totals(population)
    ranked_counts = join_lookups(
        cohorts.withColumnRenamed("n", "n_with"),
        ranked.lookup("value", **lookup_columns),
    )
    return _compute_effects(
        ranked_counts, [*population.keys, *labels], magnitudes, min_rows
    )


def _compute_effects(
    ranked_counts: DataFrame,
    keys: Sequence[str],
    magnitudes: Sequence[int],
    min_rows: int = 0,
) -> DataFrame:
    """Compute test statistics from each cohort's counts (``n_with``) and its population's ranks.

    The "without" cohort is never materialized: it is the population totals minus the "with" cohort.
    Sums are subtracted per magnitude bucket, so a very large value in one cohort cannot cause
    precision loss in the other.
    """
    n_with = col("n_with")
    n_without = col("n_without")
    total = col("total")
    sum_without = lit(0.0)
    for i, magnitude in enumerate(magnitudes):
        bucket, (cohort_count, cohort_sum) = col("classes")[i], _magnitude_aggregates(
            n_with, magnitude
        )
        sum_without += when(
            F.max(bucket["n"]) > cohort_count, F.max(bucket["sum"]) - cohort_sum
        ).otherwise(0)
    sums = ranked_counts.groupBy(*keys).agg(
        F.sum(n_with).alias("n_with"),
        F.sum(n_with * col("value")).alias("sum_with"),
        sum_without.alias("sum_without"),
        F.sum(n_with * col("rank")).alias("rank_sum"),
        count_if(n_with > 0).alias("values_with"),
        count_if(n_with == col("n")).alias("values_only_with"),
        *(F.max(name).alias(name) for name in _POPULATION_TOTALS),
    )
    cohorts = sums.filter(n_with >= min_rows).withColumns(
        {
            "n_without": total - n_with,
            "mean_with": try_divide("sum_with", n_with),
            "mean_without": try_divide("sum_without", total - n_with),
        }
    )
    n_pairs = n_with.cast("double") * n_without
    u_variance = try_divide(n_pairs / total * col("rank_squares"), total - 1)
    results = cohorts.select(
        *keys,
        "n_with",
        "n_without",
        "mean_with",
        "mean_without",
        (n_pairs / 2 - col("rank_sum")).alias("u"),
        normal_p(try_divide(F.abs("rank_sum") - 0.5, sqrt(u_variance))).alias("p"),
        _cohens_d().alias("cohens_d"),
    )
    return results.withColumn("significant", is_significant(col("p")))


def _cohens_d() -> Column:
    """Return the difference in means divided by the pooled sample standard deviation.

    Zero variance is detected from distinct value counts, which have no floating-point error.
    """
    n_with = col("n_with")
    n_without = col("n_without")
    total = col("total")
    mean_diff = col("mean_with") - col("mean_without")
    ss_within = (
        col("value_squares") - mean_diff * mean_diff * n_with * n_without / total
    )
    has_variance = (col("values_with") > 1) | (
        col("n_values") - col("values_only_with") > 1
    )
    is_defined = (n_with > 1) & (n_without > 1) & has_variance & (ss_within > 0)
    return when(is_defined, mean_diff / sqrt(ss_within / (total - 2)))
