"""Load a directory of XLSX files as a table of uploads, listing and reading them on executors.

Spark's built-in file source would embed every file name in the plan and silently skip files
that are empty or whose names start with an underscore or a dot.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    length,
    lower,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from rehabtally.session import checkpoint
from rehabtally.sources import files

_BYTES_PER_TASK = 32 << 20


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an XLSX file or directory into workbook_id, file_name, content and clashes_with.

    A file named ``<number>.xlsx`` (case-insensitive) uses that number as its ID. Other names are
    hashed to a negative ID. On an ID collision the shortest name keeps the ID, with ties broken by
    descending name. The other files get hashed IDs and have clashes_with set to the file that kept
    the ID, which causes them to be quarantined.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    fs_uri, root_path = files.qualify_path(spark, path)
    fs_uri = fs_uri.replace("s3a://", "s3://", 1)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(fs_uri)
        root_info = filesystem.get_file_info(root_path)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root_path))
        )
        xlsx_files = (
            e for e in entries if e.is_file and e.base_name.lower().endswith(".xlsx")
        )
        if rows := [
            {"path": e.path, "file_name": e.base_name, "size": e.size}
            for e in xlsx_files
        ]:
            yield pa.RecordBatch.from_pylist(rows)

    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        filesystem = fs.FileSystem.from_uri(fs_uri)[0]
        contents = []
        for file_path in paths.to_pylist():
            with filesystem.open_input_file(file_path) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    single_partition_df = spark.range(0, 1, 1, 1)
    listing_df = single_partition_df.mapInArrow(
        list_files, "path string, file_name string, size long"
    )
    keyed_df = checkpoint(_with_workbook_ids(listing_df))
    [(total_bytes,)] = keyed_df.agg(zeroifnull(F.sum("size"))).collect()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BYTES_PER_TASK)
    )
    return keyed_df.repartition(num_partitions, "workbook_id").select(
        "workbook_id", "file_name", read_files("path").alias("content"), "clashes_with"
    )


def _with_workbook_ids(listing_df: DataFrame) -> DataFrame:
    name = col("file_name")
    parsed_id = regexp_extract(lower(name), r"^(-?[0-9]+)\.xlsx$", 1).try_cast("bigint")
    hashed_id = xxhash64(name).bitwiseOR(-(2**63))
    candidate_id = coalesce(parsed_id, hashed_id)
    canonical_name = first(name).over(
        Window.partitionBy(candidate_id).orderBy(length(name), name.desc())
    )
    return listing_df.withColumns(
        {
            "workbook_id": when(name == canonical_name, candidate_id).otherwise(
                hashed_id
            ),
            "clashes_with": when(name != canonical_name, canonical_name),
        }
    )
