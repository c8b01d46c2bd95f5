"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Entropy balancing (Hainmueller, 2012) assigns each document an expected number of copies that meets
every source's token target while minimizing the relative entropy from one copy per document. The
sampling rates are min(max_copies, exp(tilt * size)), with a per-source tilt that minimizes the
convex dual. A downsampled source therefore drops long documents first and retains most documents.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from rehabtally.llm.columns import (
    group_key,
    deterministic_uniform,
    unwrap_rows,
    wrap_rows,
)
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_PRIORITY_BINS = 1 << 14


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, cycling ``pattern`` over the sorted sources, nulls last."""
    source_counts = docs.groupBy(col(source_col).alias("source")).count()
    frequencies = FrequencyTable.from_counts(
        source_counts.withColumn("value", group_key("source"))
    )
    pattern_index = (col("place") % len(pattern)).cast("int")
    weight = get(lit([float(weight) for weight in pattern]), pattern_index).alias(
        "weight"
    )
    return frequencies.with_sums_below(place=lit(1)).rows.select("source", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add size, source_size, target, rate and copies columns, replacing any that already exist.

    The token budget, ``share`` times the total size, is split according to ``weights``
    (source, weight). Each target is capped at ``max_copies`` times the source's size, and the
    excess is redistributed to the other sources by weight. Each source's sampled size is within
    half a document of its target.

    Null is treated as a regular source, and sources without a weight get no copies. A null size is
    treated as 0, and such documents get one copy. Rows with the same id, source and size get the
    same number of copies.
    """
    mixed = _with_copies(docs, weights, size, share, max_copies, id_col, source_col)
    output_cols = ("size", "source_size", "target", "rate", "copies")
    return unwrap_rows(mixed, {name: col(name) for name in output_cols})


def resample_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the input rows unchanged, each repeated by its copy count from :func:`mix_sources`."""
    mixed = _with_copies(docs, weights, size, share, max_copies, id_col, source_col)
    return unwrap_rows(
        mixed.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _with_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float,
    max_copies: int,
    id_col: str,
    source_col: str,
) -> DataFrame:
    size = greatest(size.cast("long"), lit(0))
    rows = wrap_rows(docs, source=group_key(source_col), size=size, id=col(id_col))
    rows = rows.withColumn("draw", deterministic_uniform("mixing", "id", "size"))
    sizes = checkpoint(rows.select("source", "size", "draw"))
    histogram = checkpoint(sizes.groupBy("source", "size").count())
    targets = _capped_targets(histogram, weights, share, max_copies)
    tilts = _solve_tilts(histogram, targets, max_copies)
    rate = _sampling_rate(max_copies)
    cutoffs = _rounding_cutoffs(join_lookups(sizes, tilts).withColumn("rate", rate))
    joined = join_lookups(
        rows, Lookup.of(tilts.table.join(cutoffs, "source"), ["source"])
    )
    copies = floor("rate") + (_pareto_priority() < col("cutoff")).cast("int")
    return joined.withColumn("rate", rate).withColumn("copies", copies.cast("int"))


def _capped_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute token targets by water-filling, reallocating any excess to uncapped sources."""
    sizes = histogram.groupBy("source").agg(
        _weighted_token_sum(lit(1)).alias("source_size")
    )
    by_source = weights.groupBy(group_key("source").alias("source"))
    source_weights = by_source.agg(F.sum("weight").alias("weight"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = checkpoint(
        sizes.join(source_weights, "source", "left").withColumn("weight", weight)
    )
    cap = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        [(next_scale,)] = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).collect()
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = next_scale


def _solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> Lookup:
    """Solve the dual with Newton's method, scanning the size histogram once per iteration.

    The gradient is the expected token count minus the target, and the Hessian is diagonal. If a
    Newton step leaves the interval that brackets the solution, bisection is used instead.
    """
    tilt, target = col("tilt"), col("target")
    max_tilt = math.log(max_copies) + 1
    min_tilt = log(try_divide(target, col("source_size"))) - max_tilt
    initial_tilt = when(target >= col("source_size") * max_copies, max_tilt).otherwise(
        0.0
    )
    bracket = {"tilt": initial_tilt, "low": min_tilt, "high": lit(max_tilt)}
    state = Lookup.of(targets.withColumns(bracket), ["source"])
    rate = _sampling_rate(max_copies)
    gradient = (_weighted_token_sum(rate) - target).alias("gradient")
    hessian = _weighted_token_sum(when(rate < max_copies, rate * col("size"))).alias(
        "hessian"
    )
    has_converged = F.abs("gradient") <= _TOLERANCE * target
    low = when(col("gradient") < 0, tilt).otherwise(col("low"))
    high = when(col("gradient") > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide("gradient", "hessian")
    in_bracket = (low < newton) & (newton < high)
    next_tilt = (
        when(has_converged, tilt).when(in_bracket, newton).otherwise((low + high) / 2)
    )
    for _ in range(_MAX_ITERATIONS):
        by_source = join_lookups(histogram, state).groupBy(*state.table.columns)
        derivatives = checkpoint(by_source.agg(gradient, hessian))
        if not derivatives.filter(~has_converged).count():
            return state
        updated = derivatives.withColumns({"tilt": next_tilt, "low": low, "high": high})
        state = Lookup(updated.drop("gradient", "hessian"), state.keys, state.size)
    raise RuntimeError("The source tilts did not converge")


def _rounding_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Find each source's priority cutoff, below which rates round up, to best match its target.

    Cumulative sums over priority bins locate the bin containing the cutoff, so only that bin's
    rows need sorting.
    """
    priority = col("priority")
    rows = doc_rates.withColumn("priority", _pareto_priority())
    rows = rows.withColumn("bin", floor(priority * _PRIORITY_BINS))
    bins = rows.groupBy("source", "target", "bin").agg(
        F.sum("size").alias("size"), F.sum(floor("rate") * col("size")).alias("certain")
    )
    source_window = Window.partitionBy("source")
    shortfall = greatest(col("target") - F.sum("certain").over(source_window), lit(0.0))
    remaining = shortfall - (
        F.sum("size").over(source_window.orderBy("bin")) - col("size")
    )
    candidate_bins = bins.withColumn("lacking", remaining).filter(col("lacking") >= 0)
    cutoff_bins = candidate_bins.groupBy("source").agg(
        F.max("bin").alias("bin"), F.min("lacking").alias("lacking")
    )
    bin_rows = join_lookups(
        rows, Lookup.of(cutoff_bins, ["source", "bin"]), how="inner"
    )
    sizes = bin_rows.groupBy("source", "bin", "lacking", priority).agg(
        F.sum("size").alias("size")
    )
    midpoint = F.sum("size").over(source_window.orderBy(priority)) - col("size") / 2
    bin_end = least((col("bin") + 1) / _PRIORITY_BINS, lit(1.0))
    limit = when(midpoint > col("lacking"), priority).otherwise(bin_end)
    return (
        sizes.withColumn("limit", limit)
        .groupBy("source")
        .agg(F.min("limit").alias("cutoff"))
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    is_eligible = (col("weight") > 0) & ((col("target") > 0) | (col("size") == 0))
    return when(is_eligible, capped_rate).otherwise(0.0)


def _pareto_priority() -> Column:
    """Return Rosén's Pareto sampling priority, from 0 to 1.

    Lower values are selected first, with the rate's fractional part as the inclusion probability.
    """
    fraction = col("rate") - floor("rate")
    draw = col("draw")
    return draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))


def _weighted_token_sum(factor: Column) -> Column:
    return F.sum(col("count") * col("size") * factor)
