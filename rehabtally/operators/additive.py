"""Least-squares effects of two crossed factors, with any number of levels in either.

The effects of the first factor are eliminated, since each is just a mean of residuals. That
leaves one linear equation per level of the second factor. Small systems are solved directly from
a matrix aggregated across tasks; larger ones use conjugate gradients on distributed tables.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    struct,
    try_divide,
)

from rehabtally.functions.stats import finite_or_null
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import drop_nulls, create_literal_table
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint_state, task_rows

# Limits the direct solver's matrix to 8 MiB.
_MAX_DIRECT_LEVELS = 1024
# Iteration stops when no level's mean residual exceeds this fraction of the initial maximum.
_RELATIVE_TOLERANCE = 1e-10


def fit_additive_effects(
    df: DataFrame, target: str, first_factor: str, second_factor: str
) -> DataFrame:
    """Fit ``target`` as the sum of one effect per level of each factor, without regularization.

    Returns n, mean, fitted and ``<factor>_effect`` for each observed combination of levels. The
    effects of ``second_factor`` average 0 over the rows. Pass the factor with fewer levels second.
    """
    observations_df = df.select(
        col(first_factor).alias("first"),
        col(second_factor).alias("value"),
        finite_or_null(col(target)).alias("y"),
    )
    means_df = (
        drop_nulls(observations_df, observations_df.columns)
        .groupBy("first", "value")
        .agg(count("*").alias("n"), avg("y").alias("mean"))
    )
    n = col("n")
    mean = col("mean")
    effect = col("effect")
    cells = FrequencyTable.from_counts(means_df, ["first"])
    levels = Lookup.of(_first_factor_residuals(cells, mean), ["value"])
    use_direct_solver = (
        0 < levels.size.rows <= min(_MAX_DIRECT_LEVELS, task_rows(df.sparkSession))
    )
    effects_df = (
        _solve_directly(cells, levels)
        if use_direct_solver
        else _solve_iteratively(cells, levels)
    )
    [(mean_effect,)] = effects_df.agg(try_divide(F.sum(n * effect), F.sum(n))).collect()
    centred_effects = replace(
        levels, table=effects_df.select("value", (effect - mean_effect).alias("effect"))
    )
    fitted_df = _with_first_factor_mean(
        replace(cells, rows=join_lookups(cells.rows, centred_effects)), mean - effect
    )
    return fitted_df.select(
        col("first").alias(first_factor),
        col("value").alias(second_factor),
        n,
        mean,
        (col("first_mean") + effect).alias("fitted"),
        col("first_mean").alias(f"{first_factor}_effect"),
        effect.alias(f"{second_factor}_effect"),
    )


def _with_first_factor_mean(cells: FrequencyTable, expr: Column) -> DataFrame:
    """Add ``first_mean``, the count-weighted mean of ``expr`` per level of the first factor."""
    totals = cells.with_totals(_sum=F.sum(col("n") * expr), _rows=F.sum("n"))
    return totals.rows.withColumn("first_mean", col("_sum") / col("_rows"))


def _first_factor_residuals(cells: FrequencyTable, expr: Column) -> DataFrame:
    """Return the row count ``n`` and residual sum ``excess`` per level of the second factor.

    Residuals are taken relative to the mean of ``expr`` within each level of the first factor.
    """
    residual_sum = F.sum(col("n") * (expr - col("first_mean")))
    grouped = _with_first_factor_mean(cells, expr).groupBy("value")
    return grouped.agg(F.sum("n").alias("n"), residual_sum.alias("excess"))


def _solve_directly(cells: FrequencyTable, levels: Lookup) -> DataFrame:
    """Solve for a low-cardinality second factor on the driver, using its level overlap matrix."""
    spark = cells.rows.sparkSession
    level_values, level_sizes, residual_sums = zip(
        *levels.table.select("value", "n", "excess").collect()
    )
    n_levels = len(level_values)
    index_lookup = replace(
        levels,
        table=create_literal_table(spark, value=level_values, index=range(n_levels)),
    )

    def accumulate_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlaps = np.zeros((n_levels, n_levels))
        for batch in batches:
            indexes = batch["indexes"]
            counts = np.zeros((batch.num_rows, n_levels))
            counts[indexes.value_parent_indices(), indexes.flatten()] = batch[
                "counts"
            ].flatten()
            overlaps += counts.T @ (counts / counts.sum(axis=1, keepdims=True))
        nonzero_indices = np.flatnonzero(overlaps)
        yield pa.record_batch(
            {"entry": nonzero_indices, "overlap": overlaps.flat[nonzero_indices]}
        )

    entries = (
        join_lookups(cells.rows, index_lookup)
        .groupBy("first")
        .agg(collect_list(struct("index", "n")).alias("cells"))
        .filter(size("cells") > 1)
        .select(col("cells.index").alias("indexes"), col("cells.n").alias("counts"))
        .mapInArrow(accumulate_overlaps, "entry bigint, overlap double")
        .groupBy("entry")
        .agg(F.sum("overlap").alias("overlap"))
        .toArrow()
    )
    overlap_matrix = np.zeros((n_levels, n_levels))
    overlap_matrix.flat[entries["entry"].to_numpy()] = entries["overlap"].to_numpy()
    system_matrix = np.diag(overlap_matrix.sum(axis=1)) - overlap_matrix
    # Scale by level size so a level with one row is as well conditioned as one with billions.
    scale = np.sqrt(level_sizes)
    scaled_effects, *_ = np.linalg.lstsq(
        system_matrix / np.outer(scale, scale), residual_sums / scale, rcond=1e-13
    )
    return create_literal_table(
        spark, value=level_values, n=level_sizes, effect=scaled_effects / scale
    )


def _solve_iteratively(cells: FrequencyTable, levels: Lookup) -> DataFrame:
    """Solve by conjugate gradients, preconditioned by level size, with all vectors in a DataFrame."""
    n, effect, residual, direction = map(col, ("n", "effect", "residual", "direction"))
    state_df = levels.table.select(
        "value", n, lit(0.0).alias("effect"), col("excess").alias("residual")
    ).withColumn("direction", lit(0.0))
    tolerance = previous_norm = None
    while True:
        convergence_df = state_df.agg(
            F.sum(residual * residual / n), F.max(F.abs(residual) / n)
        )
        [(norm, max_residual)] = convergence_df.collect()
        if tolerance is None:
            tolerance = _RELATIVE_TOLERANCE * max(max_residual or 0.0, 1.0)
        if not max_residual or max_residual <= tolerance:
            return state_df.select("value", n, effect)
        beta = norm / previous_norm if previous_norm else 0.0
        state_df = state_df.withColumn("direction", residual / n + beta * direction)
        direction_df = join_lookups(
            cells.rows, replace(levels, table=state_df.select("value", direction))
        )
        matvec_df = _first_factor_residuals(
            replace(cells, rows=direction_df), direction
        ).drop("n")
        state_df = checkpoint_state(state_df.join(matvec_df, "value"))
        [(curvature,)] = state_df.agg(F.sum(direction * col("excess"))).collect()
        step_size, previous_norm = norm / curvature, norm
        state_df = state_df.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * col("excess"),
            }
        ).drop("excess")
