"""Streaming sinks. Checkpoints are stored with the output, so queries resume on restart.

With a trigger ``interval`` such as "1 minute", a query runs until stopped. Without one, it
processes all available data and terminates, which suits scheduled jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rehabtally.sources import files

# Use RocksDB because the state of these streams does not fit in the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_table(
    stream_df: DataFrame,
    output_dir: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to the Parquet table ``<output_dir>/table``, committing each batch exactly once."""
    spark = stream_df.sparkSession
    schema_path = f"{output_dir}/schema.json"
    if not files.exists(spark, schema_path):
        files.write_json(spark, schema_path, stream_df.schema.jsonValue())
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/table"
    )
    return _start(spark, writer.partitionBy(*partition_by), output_dir, interval)


def read_committed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows committed so far by :func:`append_to_table`. The result may be empty."""
    schema = StructType.fromJson(files.read_json(spark, f"{output_dir}/schema.json"))
    return (
        spark.read.schema(schema).parquet(f"{output_dir}/table").select(*schema.names)
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    output_dir: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, as a restart can replay one."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: handler(batch_df)
    )
    return _start(stream_df.sparkSession, writer, output_dir, interval)


def _start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start the query, defaulting to RocksDB if the session has no state store configured."""
    for key, value in _ROCKSDB_STATE_STORE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )
