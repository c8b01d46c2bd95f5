"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

Keys are sampled in proportion to row size, and the sample's quantiles split the table into many
more ranges than shards. Exact range sizes are then computed, oversized ranges are resampled and
split again, and consecutive ranges are merged into shards. Each task sorts only its own ranges.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rehabtally.llm.columns import deterministic_uniform, unwrap_rows, wrap_rows
from rehabtally.operators.reshape import literal_array
from rehabtally.session import checkpoint

_SAMPLES_PER_RANGE = 8
_OVERFULL_FACTOR = 2
_MAX_PASSES = 3
# Large tables get extra ranges, up to a limit, to keep each sort small.
_RANGE_SIZE = 256 << 20
_MAX_EXTRA_RANGES = 1 << 16


class _RangeStats(NamedTuple):
    range: int
    size: int
    rows: int
    is_divisible: bool


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    id_col: str = "doc_id",
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add zero-based shard and slot columns, overwriting any that already exist.

    Slots are contiguous within each shard. Rows are ordered by ``key`` (an integer or string),
    nulls first. Ties are broken by a hash of the ID, so a hot key can span several shards. Rows
    with the same key and ID stay together. Null sizes and sizes below 1 count as 1. Shard sizes
    differ from the mean by about one range or one row, whichever is larger. Small inputs may leave
    some shards empty.
    """
    sort_key = struct(key.alias("key"), xxhash64(id_col).alias("tie"))
    keyed_df = wrap_rows(rows, point=sort_key, size=greatest(size.cast("long"), lit(1)))
    keys_df = checkpoint(keyed_df.drop("row"))
    boundaries, range_stats = _compute_ranges(keys_df, n_shards * ranges_per_shard)
    shard_ids, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, n_shards
    )
    row_index = row_number().over(Window.partitionBy("range").orderBy("point")) - 1
    shard = get(literal_array(shard_ids, "int"), "range")
    slot = get(literal_array(slot_offsets, "long"), "range") + row_index
    # Without the explode, Spark would evaluate the range lookup at planning time for an in-memory
    # table, reparsing the boundaries for every row.
    deferred_df = keyed_df.withColumn("point", explode(array("point")))
    ranged_df = deferred_df.withColumn("range", _range_index(keys_df, boundaries))
    return unwrap_rows(ranged_df, {"shard": shard, "slot": slot})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output as sorted Parquet files in new ``shard=<n>`` folders."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_ranges(
    keys_df: DataFrame, n_ranges: int
) -> tuple[list[tuple], list[_RangeStats]]:
    [(total_size,)] = keys_df.agg(coalesce(F.sum("size"), lit(0))).collect()
    target_size = total_size / max(
        n_ranges, min(total_size // _RANGE_SIZE, _MAX_EXTRA_RANGES)
    )
    boundaries: list[tuple] = []
    range_stats = [_RangeStats(0, total_size, 0, True)] if total_size else []
    oversized = [stats.range for stats in range_stats]
    for attempt in range(_MAX_PASSES):
        if not oversized:
            break
        ranged_df = keys_df.withColumn("range", _range_index(keys_df, boundaries))
        new_boundaries = _sampled_quantiles(ranged_df, oversized, target_size, attempt)
        boundaries = sorted({*boundaries, *new_boundaries}, key=_nulls_first)
        stats_df = keys_df.groupBy(_range_index(keys_df, boundaries)).agg(
            F.sum("size"), count("*"), F.min("point.tie") != F.max("point.tie")
        )
        range_stats = sorted(_RangeStats(*row) for row in stats_df.collect())
        oversized = [
            s.range
            for s in range_stats
            if s.is_divisible and s.size > _OVERFULL_FACTOR * target_size
        ]
    return boundaries, range_stats


def _sampled_quantiles(
    ranged_df: DataFrame, range_ids: Sequence[int], target_size: float, attempt: int
) -> list[tuple]:
    """Return boundaries that split the given ranges into subranges of about ``target_size``.

    Each row is sampled with probability size / step and given a weight of at least one step. This
    yields about ``_SAMPLES_PER_RANGE`` samples per subrange, regardless of table size.
    """
    step = target_size / _SAMPLES_PER_RANGE
    is_sampled = deterministic_uniform(f"splitters {attempt}", "point") * step < col(
        "size"
    )
    sampled_df = ranged_df.filter(is_sampled & col("range").isin(list(range_ids)))
    sample = (
        sampled_df.groupBy("point", "range")
        .agg(F.sum(greatest("size", lit(step))))
        .collect()
    )
    quantiles = []
    running_weights = dict.fromkeys(range_ids, 0.0)
    for sort_key, range_id, weight in sorted(
        sample, key=lambda row: _nulls_first(row.point)
    ):
        if running_weights[range_id] + weight / 2 > target_size:
            quantiles.append(tuple(sort_key))
            running_weights[range_id] = 0.0
        running_weights[range_id] += weight
    return quantiles


def _range_index(keys_df: DataFrame, boundaries: Sequence[tuple]) -> Column:
    """Return the number of boundaries at or below each row's sort key, using binary search."""
    key_type = keys_df.schema["point"].dataType.simpleString()
    boundary_array = literal_array(
        [{"key": key, "tie": tie} for key, tie in boundaries], key_type
    )
    strides = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(boundary_array, index + stride - 1) <= col("point")
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def _assign_ranges_to_shards(
    range_stats: Sequence[_RangeStats], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return the shard containing each range's midpoint and the range's slot offset within it."""
    total_size = sum(stats.size for stats in range_stats)
    cumulative_size = 0
    shard_ids = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    row_counts = [0] * n_shards
    for stats in range_stats:
        shard = (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        shard_ids[stats.range], slot_offsets[stats.range] = shard, row_counts[shard]
        cumulative_size += stats.size
        row_counts[shard] += stats.rows
    return shard_ids, slot_offsets


def _nulls_first(point: Sequence) -> tuple:
    return point[0] is not None, *point
