"""Load input tables from a data directory at the grain each query needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright
from pyspark.sql.types import StructType

from rehabtally.plans.grains import clean_records, to_courses, to_episodes
from rehabtally.sources.tables import read_table, repartition_small_input, stream_table

# Adjacent records are often duplicates, so partition them in blocks of 2^10 consecutive row IDs.
_ROW_ID_BLOCK_BITS = 10


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "visits"), shiftright("row_id", _ROW_ID_BLOCK_BITS)
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "workbooks"), "workbook_id"
    )


def read_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "referrals"), "referral_id"
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table as a stream. The braces form a glob that matches a file or a directory."""
    return stream_table(spark, f"{data_dir}/{{{name}.parquet}}", schema)


def load_cleaned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_visits(spark, data_dir))


def load_episodes(spark: SparkSession, data_dir: str, *text_cols: str) -> DataFrame:
    """Load episodes with their key columns, averaged measures and the requested text columns."""
    return to_episodes(load_cleaned_visits(spark, data_dir), text_cols)


def load_courses(spark: SparkSession, data_dir: str, *text_cols: str) -> DataFrame:
    """Load courses with their key columns, averaged measures and the requested text columns."""
    return to_courses(load_cleaned_visits(spark, data_dir), text_cols)
