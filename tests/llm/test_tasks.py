import time

import pytest

from rehabtally.llm.tasks import checkpoint_and_release, map_texts, small_batches
from tests.support import make_df, override_conf, collect_sorted_tuples


def test_map_texts_output_overwrites_passthrough_column_with_same_name(spark):
    docs_df = make_df(
        spark,
        "doc_id long, size string, text string",
        [(1, "x", "é"), (None, "y", None)],
    )
    result_df = map_texts(
        docs_df, lambda texts: [map(len, texts)], "size long", docs_df.columns, "text"
    )
    assert collect_sorted_tuples(result_df) == [(None, None, 0), (1, "é", 2)]


def test_checkpoint_and_release_deletes_shuffle_files_and_preserves_result(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_files():
        names = disk_block_manager.getAllFiles().mkString(",").split(",")
        return {name for name in names if "shuffle_" in name}

    files_before = get_shuffle_files()
    checkpointed_df = checkpoint_and_release(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while get_shuffle_files() - files_before:
        assert time.monotonic() < deadline
    assert checkpointed_df.count() == 100


def test_small_batches_respects_explicit_conf_and_restores_defaults_on_exit(spark):
    arrow_batch_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    parquet_batch_key = "spark.sql.parquet.columnarReaderBatchSize"
    with override_conf(spark, {arrow_batch_key: "1000"}):
        with pytest.raises(InterruptedError), small_batches(spark):
            assert (
                spark.conf.get(arrow_batch_key),
                spark.conf.get(parquet_batch_key),
            ) == ("1000", "64")
            raise InterruptedError
        assert (
            spark.conf.get(arrow_batch_key),
            spark.conf.get(parquet_batch_key, None),
        ) == ("1000", None)
