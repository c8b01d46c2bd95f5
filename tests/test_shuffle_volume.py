"""Test the shuffle volume of shared transformations, which drives disk usage on large inputs."""

import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from rehabtally.operators.collapse import collapse, keep_first_per_value
from rehabtally.plans.grains import (
    clean_records,
    repartition_by_course,
    to_courses,
    to_episodes,
)
from rehabtally.plans.quality import get_diagnosis_review_rows
from rehabtally.queries import features, records
from rehabtally.schema import VISIT_SCHEMA
from rehabtally.session import (
    TASK_ROWS_SETTING,
    checkpoint,
    eager_shuffle_cleanup,
    get_checkpoint_dir,
)
from rehabtally.sources import files
from rehabtally.sources.tables import read_table, write_table
from tests.support import (
    assert_same_rows,
    make_df,
    override_conf,
    count_shuffled_rows,
    collect_sorted_tuples,
    write_parquet,
)

NUM_ROWS = 20_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@pytest.mark.parametrize("task_rows", [100_000, 200])
def test_collapse_shuffles_each_row_once_not_per_column(spark, task_rows):
    rng = np.random.default_rng(0)
    rows = [
        (max(n // 6, 100), *rng.choice([None, "", "a", "b"], 4)) for n in range(1800)
    ]
    df = make_df(spark, "key int, a string, b string, c string, d string", rows)

    def compute_mode(key, column):
        counts = Counter(
            row[column] for row in rows if row[0] == key and row[column] is not None
        )
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    with override_conf(spark, {TASK_ROWS_SETTING: task_rows}):
        collapsed_df = collapse(df, ["key"])
    assert collect_sorted_tuples(collapsed_df) == [
        (k, *(compute_mode(k, c) for c in range(1, 5))) for k in range(100, 300)
    ]
    assert count_shuffled_rows(collapsed_df) <= (1800 if task_rows > 1800 else 1400)


def test_keep_first_per_value_bounds_partition_size(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "id div 4 AS key", "string(id % 2) AS text"
    )
    with override_conf(spark, {TASK_ROWS_SETTING: 250}):
        deduped_df = keep_first_per_value(df, ["key"], "text", "id")
    row_partitions = collect_sorted_tuples(
        deduped_df.withColumn("task", spark_partition_id()), "id", "task"
    )
    assert [row_id for row_id, _ in row_partitions] == [
        n for n in range(NUM_ROWS) if n % 4 < 2
    ]
    assert (
        max(Counter(partition_id for _, partition_id in row_partitions).values()) < 500
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (records.collapse_courses, 2),
        (records.romanized_episodes, 3),
        (records.schema_profile, 11),
    ],
)
def test_query_shuffle_volume_is_bounded(spark, small_dir, query, shuffles):
    n_records = read_table(spark, small_dir, "visits").count()
    assert count_shuffled_rows(query(spark, small_dir)) <= shuffles * n_records


def test_eager_shuffle_cleanup_deletes_shuffle_files_after_execution(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_files():
        return {
            name
            for name in disk_block_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    files_before = get_shuffle_files()
    with eager_shuffle_cleanup(spark):
        checkpointed_df = checkpoint(spark.range(NUM_ROWS).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while get_shuffle_files() - files_before:
        assert time.monotonic() < deadline
    assert checkpointed_df.count() == NUM_ROWS


def make_skewed_records(n_records):
    """Generate synthetic records with one large course, many small courses and some null keys."""
    return [
        {
            "row_id": n,
            "patient_id": max(n // 20, 10) if n % 31 else None,
            "age": n % 7,
            "treatment": "Diz" if n % 37 else None,
            "sessions_text": [None, "10", "15"][n % 3],
            "diagnoses": [None, "a", "b", "c"][n % 4],
        }
        for n in range(n_records)
    ]


@pytest.mark.parametrize(("task_rows", "most_shuffled"), [(100_000, 0), (100, 500)])
def test_episodes_courses_and_review_rows_share_one_shuffle(
    spark, task_rows, most_shuffled
):
    cleaned_df = clean_records(make_df(spark, VISIT_SCHEMA, make_skewed_records(1000)))
    with override_conf(spark, {TASK_ROWS_SETTING: task_rows}):
        repartitioned = repartition_by_course(cleaned_df)
    assert not [t for t in spark.catalog.listTables() if not t.isTemporary]
    for transform in (to_episodes, to_courses, get_diagnosis_review_rows):
        result_df = transform(cleaned_df, dealt=repartitioned)
        assert_same_rows(result_df, transform(cleaned_df))
        assert count_shuffled_rows(result_df) <= most_shuffled


def test_write_table_output_is_smaller_than_default_parquet(spark, output):
    df = spark.range(0, NUM_ROWS, 1, 1).selectExpr(
        "id", "concat('diz ', hash(id)) AS treatment"
    )
    df.write.parquet(f"{output}/plain")
    assert collect_sorted_tuples(
        write_table(df, output, "packed")
    ) == collect_sorted_tuples(df)
    compressed_bytes, default_bytes = (
        files.get_total_bytes(spark, f"{output}/{name}") for name in ("packed", "plain")
    )
    assert compressed_bytes < 0.8 * default_bytes


def test_schema_profile_does_not_reshuffle_records_per_grain(spark, tmp_path):
    write_parquet(
        tmp_path / "visits.parquet", VISIT_SCHEMA, make_skewed_records(NUM_ROWS)
    )
    assert (
        count_shuffled_rows(records.schema_profile(spark, str(tmp_path)))
        < 1.5 * NUM_ROWS
    )


def test_classifier_leaves_no_scratch_tables_in_checkpoint_dir(spark, tmp_path):
    session_overrides = ({"sessions_text": str(14 + n // 20 % 2)} for n in range(600))
    visits = [
        record | override
        for record, override in zip(make_skewed_records(600), session_overrides)
    ]
    write_parquet(tmp_path / "visits.parquet", VISIT_SCHEMA, visits)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    scratch_paths_before = set(checkpoint_dir.rglob("scratch-*"))
    assert features.standard_course_classifier(spark, str(tmp_path)).count() == 20
    assert set(checkpoint_dir.rglob("scratch-*")) == scratch_paths_before
