"""File utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = _resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the file system URI for ``path`` and the absolute path within that file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getUri().toString(), fs.makeQualified(hadoop_path).toUri().getPath()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically write a new JSON file, raising FileExistsError if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}")
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(content, indent=2).encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@contextmanager
def staging_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a directory named ``prefix`` plus a random suffix; delete it if the block raises."""
    directory = f"{prefix}-{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)
    try:
        yield directory
    except BaseException:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def temporary_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a directory like :func:`staging_dir`, but always delete it when the block exits."""
    with staging_dir(spark, prefix) as directory:
        yield directory
        fs, hadoop_path = _resolve_path(spark, directory)
        fs.delete(hadoop_path, True)
