"""Batch and streaming I/O for Parquet tables."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rehabtally.session import new_scratch_path, get_checkpoint_dir
from rehabtally.sources import files
from rehabtally.sources.versions import get_current_version, new_version

_BATCH_BYTES_PER_CORE = 512 << 20
# Jobs write the same courses several times, and zstd compresses their text columns much better.
_COMPRESSION = "zstd"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a single file or a directory of files, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, path: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream.

    A backlog is processed in micro-batches sized to the cluster, so an interruption loses little
    work. Passing file source ``options``, such as ``maxFilesPerTrigger``, replaces that limit.
    """
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = options or {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def repartition_small_input(
    df: DataFrame, key: Column | str, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Inputs with at least one partition per core are returned unchanged, so large ones never shuffle.
    A stream has no partition count, so that of the batch table ``reference_df`` is used instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        df if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return df.repartition(num_cores, key) if num_partitions < num_cores else df


def write_table(df: DataFrame, directory: str, name: str, **options: str) -> DataFrame:
    """Write a new table under ``directory`` and return a DataFrame that reads it back."""
    path = f"{directory}/{name}"
    df.write.option("compression", _COMPRESSION).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write an intermediate result to Parquet, which unlike a checkpoint allows column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, "scratch"), "table")


def write_bucketed_table(
    df: DataFrame, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`write_scratch_table`, but bucketed so that grouping by ``keys`` avoids a shuffle.

    Spark only reads bucketing metadata from the catalog, so the table is registered there until
    it has been loaded.
    """
    spark = df.sparkSession
    table_name = f"rehabtally_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    path = new_scratch_path(spark, "scratch")
    writer.saveAsTable(table_name, "parquet", path=path, compression=_COMPRESSION)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`write_scratch_table` whose tables are deleted on block exit.

    Rows with repeated strings use a fraction of the storage they would need in a checkpoint.
    """
    with files.temporary_dir(
        spark, f"{get_checkpoint_dir(spark)}/temporary"
    ) as temp_dir:
        yield lambda df: write_table(df, temp_dir, uuid.uuid4().hex)


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as the only table in a new version of ``output_dir`` and read it back."""
    with new_version(df.sparkSession, output_dir) as version_dir:
        return write_table(df, version_dir, name)


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest committed version of ``output_dir``."""
    return spark.read.parquet(f"{get_current_version(spark, output_dir)}/{name}")
