"""Helpers for running NumPy code over texts in Spark tasks, in chunks of bounded byte size."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rehabtally.llm.columns import null_to_empty
from rehabtally.session import checkpoint

_CHUNK_BYTES = 2 << 20
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()


def text_bytes(text_col: str) -> Column:
    return null_to_empty(text_col).cast("binary").alias("_text_bytes")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into chunks of whole texts. The last column must hold :func:`text_bytes`."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk, chunk.columns[-1].to_pylist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Parquet reader and Arrow batch sizes for jobs that run in this context.

    Spark's default batches hold thousands of rows, and a task keeps several copies of each. Sizes
    explicitly configured on the session are not overridden.
    """
    unset_keys = [key for key in _SMALL_BATCHES if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_BATCHES[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence],
    schema: str,
    keep_cols: Sequence[Column | str],
    text_col: str,
) -> DataFrame:
    """Return one row per document: ``keep_cols`` followed by the columns ``batch_fn`` returns.

    ``batch_fn`` receives UTF-8 encoded texts, with nulls as empty bytes. A result column replaces
    a kept column of the same name.
    """
    result_schema = DataType.fromDDL(schema)
    input_df = docs.select(*keep_cols, text_bytes(text_col)).drop(*result_schema.names)
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            result_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(batch_fn(texts), arrow_types)
            ]
            yield pa.record_batch(
                chunk.columns[:-1] + result_arrays, names=output_schema.names
            )

    return input_df.mapInArrow(process_batches, output_schema)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and free its shuffle files without waiting for garbage collection.

    A query plan captures the shuffle cleanup setting when the plan is created.
    """
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return checkpoint(cleanup_enabled_df)
