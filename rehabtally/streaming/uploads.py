"""Streaming ingestion of uploaded workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rehabtally.plans.grains import clean_records
from rehabtally.sources import workbooks as sheets
from rehabtally.streaming.sinks import append_to_table, read_committed_rows


def start_loading(
    workbooks: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that appends each file's cleaned records or its rejection reason.

    Records and rejections share one sink, partitioned by ``status``, so each file is parsed once
    and committed once. The query is stateless and does not shuffle.
    """
    parsed_df = sheets.parse_workbooks(workbooks)
    is_record = ~sheets.is_file_row()
    is_accepted = col("status") == sheets.OK
    output_df = clean_records(parsed_df.filter(is_record == is_accepted))
    return append_to_table(
        output_df, output_path, trigger_interval, partition_by=["status"]
    )


def read_cleaned_records(spark: SparkSession, output_path: str) -> DataFrame:
    return sheets.get_accepted_records(read_committed_rows(spark, output_path))


def quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    return sheets.get_rejected_files(read_committed_rows(spark, output_path))
