"""Atomic, versioned publishing of job output.

Each run writes to a new subdirectory of the output directory, then records it in the next numbered
file of a commit log. The latest commit defines the current output. A rerun therefore replaces it
atomically, readers never see partial results, and nothing relies on renaming or listing directories,
which is slow on object stores. Deleting old versions is left to the owner of the directory.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rehabtally.sources import files

_VERSION_NAME = re.compile(r"v(\d{8})-[0-9a-f]+")


@contextmanager
def new_version(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield an empty directory and commit it as the current version if the block succeeds.

    The commit fails if a concurrent run has published in the meantime.
    """
    commit_number = _find_last_commit_number(spark, output_dir) + 1
    with files.staging_dir(spark, f"{output_dir}/v{commit_number:08d}") as version_dir:
        yield version_dir
        files.write_json(
            spark,
            _commit_path(output_dir, commit_number),
            {"name": version_dir.rpartition("/")[2]},
        )


def get_current_version(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest committed version."""
    commit_number = _find_last_commit_number(spark, output_dir)
    if not commit_number:
        raise FileNotFoundError(f"No run has finished in {output_dir}")
    return f"{output_dir}/{files.read_json(spark, _commit_path(output_dir, commit_number))['name']}"


def get_or_pin_version(spark: SparkSession, output_dir: str, pin_path: str) -> str:
    """Return the version recorded at ``pin_path``, pinning the current version on first use.

    This lets a stream keep the same side input across restarts.
    """
    if not files.exists(spark, pin_path):
        files.write_json(
            spark, pin_path, {"folder": get_current_version(spark, output_dir)}
        )
    return files.read_json(spark, pin_path)["folder"]


def has_version(spark: SparkSession, output_dir: str) -> bool:
    return files.exists(spark, _commit_path(output_dir, 1))


def list_expired_versions(
    spark: SparkSession,
    output_dir: str,
    num_retained: int = 1,
    in_use: Collection[str] = (),
) -> list[str]:
    """List version directories older than the latest ``num_retained``, except those ``in_use``.

    Includes directories left by killed runs. Retain enough versions for active readers and for
    any stream that has pinned one.
    """
    last_expired = _find_last_commit_number(spark, output_dir) - max(1, num_retained)
    matches = filter(
        None, map(_VERSION_NAME.fullmatch, files.list_dir(spark, output_dir))
    )
    expired_names = (match[0] for match in matches if int(match[1]) <= last_expired)
    return [f"{output_dir}/{name}" for name in expired_names if name not in in_use]


def _commit_path(output_dir: str, commit_number: int) -> str:
    return f"{output_dir}/_commits/{commit_number:08d}.json"


def _find_last_commit_number(spark: SparkSession, output_dir: str) -> int:
    """Find the latest commit by exponential search. Commits are numbered from 1 without gaps."""
    commit_number, stride = 0, 1
    while files.exists(spark, _commit_path(output_dir, stride)):
        commit_number, stride = stride, 2 * stride
    stride = commit_number
    while stride := stride // 2:
        if files.exists(spark, _commit_path(output_dir, commit_number + stride)):
            commit_number += stride
    return commit_number
