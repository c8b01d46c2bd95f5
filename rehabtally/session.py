"""Spark session setup, configured limits and the shared directory for intermediate results."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.rehabtally.taskRows"
DEFAULT_TASK_ROWS = 100_000

_MAX_CONCURRENT_STEPS = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tuned for jobs made up of many short, checkpointed steps.
_SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# Records compress well, so even 1 MB holds many rows. Small partitions keep all local cores busy.
_LOCAL_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library also accepts externally created sessions."""
    builder = SparkSession.builder.appName("rehabtally")
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        for key, value in {
            **_LOCAL_DEFAULTS,
            "spark.sql.shuffle.partitions": num_cores,
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of frequency table rows a task may process as a single group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, negative if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder, which is removed when the process
    ends. A cluster has to name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rehabtally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and compute numeric aggregates over its rows in the same pass."""
    # Avoid Observation objects, which would leave the session unable to serialize MLlib models.
    observed_df = df.observe(
        "totals", *(agg.alias(f"total{i}") for i, agg in enumerate(aggregates))
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed_df, [metrics.get(i) for i in range(len(aggregates))]


def checkpoint_state(df: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative algorithm and apply :func:`drop_size_estimate`."""
    return drop_size_estimate(checkpoint(df))


def drop_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Drop a checkpoint's size estimate, whose digit count doubles with each self-join."""
    spark = checkpointed_df.sparkSession
    jdf = checkpointed_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files of plans created in this block after execution instead of at GC time."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave cores idle.

    Results are returned in input order. If a step fails, its error is raised after all running
    steps have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
