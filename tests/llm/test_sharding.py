import itertools
import random

import pytest
from pyspark.sql.functions import col, struct, xxhash64

from rehabtally.llm import sharding
from rehabtally.llm.sharding import assign_shards, write_shards
from rehabtally.session import checkpoint
from tests.support import make_df, collect_sorted_tuples

RECORD_SCHEMA = "doc_id long, key string, bytes long"


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed records: a third share one hot key, and record sizes grow with the key."""
    rng = random.Random(1)
    keys = [
        rng.choice([None, *[500] * 4, *rng.sample(range(1000), 7)])
        for _ in range(12_000)
    ]
    rows = [
        (n, key and f"{key:03}", rng.randint(1, 10 + (key or 0)))
        for n, key in enumerate(keys)
    ]
    return make_df(
        spark, RECORD_SCHEMA, [(n, key or None, size) for n, key, size in rows]
    )


def test_shards_are_balanced_and_sorted_with_contiguous_slots(records):
    sharded_df = assign_shards(records, 8, col("bytes"), col("key"))
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert sorted(row.doc_id for row in rows) == list(range(12_000))
    assert [row.key or "" for row in rows] == sorted(row.key or "" for row in rows)
    shards = [
        list(shard_rows)
        for _, shard_rows in itertools.groupby(rows, lambda row: row.shard)
    ]
    mean_shard_bytes = sum(row.bytes for row in rows) / 8
    for shard_rows in shards:
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert sum(row.bytes for row in shard_rows) == pytest.approx(
            mean_shard_bytes, rel=0.02
        )
    resharded_df = assign_shards(records.repartition(5), 8, col("bytes"), col("key"))
    assert resharded_df.orderBy("shard", "slot").collect() == rows


def test_splits_oversized_ranges_caused_by_sparse_sampling(records, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    sort_key = struct("key", xxhash64("doc_id").alias("tie"))
    sort_keys_df = checkpoint(
        records.select(sort_key.alias("point"), col("bytes").alias("size"))
    )
    max_range_sizes = []
    for max_passes in (1, 3):
        monkeypatch.setattr(sharding, "_MAX_PASSES", max_passes)
        max_range_sizes.append(
            max(stats.size for stats in sharding._compute_ranges(sort_keys_df, 200)[1])
        )
    assert max_range_sizes[1] < 0.8 * max_range_sizes[0]


def test_edge_case_rows_round_trip(spark, output):
    rows = [(None, None, None), (1, "a", 0), (1, "a", 0), (2, "b", 10**9)]
    sharded_df = assign_shards(
        make_df(spark, RECORD_SCHEMA, rows), 4, col("bytes"), col("key")
    )
    write_shards(sharded_df, output)
    written_df = spark.read.parquet(output)
    assert collect_sorted_tuples(written_df, "doc_id", "key", "bytes") == rows
    assert collect_sorted_tuples(written_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (2, 0),
    ]
