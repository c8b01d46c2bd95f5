"""Test the query plan properties needed to handle data skew and large inputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_if, lit, repeat, spark_partition_id, when
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.tally import FrequencyTable
from rehabtally.plans.grains import clean_records, to_episodes
from rehabtally.plans.groups import compute_department_mean_sessions
from rehabtally.session import (
    TASK_ROWS_SETTING,
    get_broadcast_threshold,
    checkpoint,
    run_in_parallel,
    get_checkpoint_dir,
)
from rehabtally.sources.tables import read_table
from tests.support import SCALE_OUT_CONF, make_df, override_conf, collect_sorted_tuples

NUM_ROWS = 90_000
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df, column) -> float:
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(count_if(col(column) >= 0)).collect()
    )
    return max(size for _, size in partition_sizes) / sum(
        size for _, size in partition_sizes
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookups_matches_plain_join(spark, either_scale, how):
    join_key = when(col("id") % 3 == 0, 1).when(col("id") % 7 > 0, col("id") % 50)
    df = spark.range(3000).withColumn("key", join_key)
    lookup_df = make_df(
        spark, "key int, name string", [(k, f"name {k}") for k in range(1, 30)]
    )
    joined_df = join_lookups(df, Lookup.of(lookup_df, ["key"]), how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("others", [["id"], []])
def test_hot_key_is_spread_across_partitions_even_with_identical_rows(spark, others):
    skewed_df = spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        *others, "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(NUM_ROWS).select(
        col("id").alias("key"), col("id").alias("found")
    )
    with override_conf(spark, SCALE_OUT_CONF | AQE_DISABLED_CONF):
        assert (
            largest_task_share(
                join_lookups(skewed_df, Lookup.of(lookup_df, ["key"])), "found"
            )
            < 0.2
        )


def test_lookup_with_few_rows_but_long_strings_is_not_broadcast(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return get_executed_plan(
            join_lookups(spark.range(NUM_ROWS), Lookup.of(lookup_df, ["id"]))
        )

    with override_conf(spark, {BROADCAST_THRESHOLD_SETTING: "64k"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(10_000)


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("10MB", 10 << 20), ("512b", 512)]
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, size):
    with override_conf(spark, {BROADCAST_THRESHOLD_SETTING: setting}):
        assert get_broadcast_threshold(spark) == size


@pytest.mark.parametrize("value", ["1e15D + id", "exp(id / 200)", "lpad(id, 300, '0')"])
def test_large_group_is_ranked_exactly_across_partitions(spark, value):
    counts_df = spark.range(NUM_ROWS).selectExpr(
        "'all' AS team", f"{value} AS value", "id", "1 AS n"
    )
    with override_conf(spark, {TASK_ROWS_SETTING: 5000} | AQE_DISABLED_CONF):
        ranked_df = (
            FrequencyTable.from_counts(counts_df, ["team"])
            .with_sums_below(below=col("n"))
            .rows
        )
        assert ranked_df.filter("below = id").count() == NUM_ROWS
        assert largest_task_share(ranked_df, "below") < 0.2


def test_summary_prunes_columns_and_avoids_python_udfs(spark, small_dir):
    episodes_df = to_episodes(
        clean_records(read_table(spark, small_dir, "visits")), ["department"]
    )
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(compute_department_mean_sessions(episodes_df))
    read_schema = "struct<patient_id:bigint,department:string,treatment:string,sessions_text:string>"
    assert f"ReadSchema: {read_schema}" in plan
    assert "IsNotNull(patient_id)" in plan
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
    assert not any(
        "Filter" in line and "translate" in line for line in plan.split("\n")
    )


def test_checkpoint_writes_to_shared_checkpoint_dir(spark):
    checkpointed_rdd = checkpoint(spark.range(5))._jdf.queryExecution().logical().rdd()
    assert (
        checkpointed_rdd.getCheckpointFile()
        .get()
        .startswith(spark.sparkContext.getCheckpointDir())
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_preserves_result_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
