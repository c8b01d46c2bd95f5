"""End-to-end pipelines over uploaded files or the record table, and upload audits."""

from pyspark.sql import DataFrame, SparkSession

from rehabtally.jobs.extra_columns import collapse_workbooks
from rehabtally.jobs.features import publish_features_from_workbooks
from rehabtally.jobs.ingest import ingest_workbooks
from rehabtally.jobs.report import report_on_records, report_on_workbooks
from rehabtally.plans.uploads import audit_workbooks, infer_schema
from rehabtally.queries import inputs
from rehabtally.schema import WORKBOOK_SCHEMA
from rehabtally.session import new_scratch_path
from rehabtally.sources.tables import publish_table, read_table, repartition_small_input
from rehabtally.streaming import uploads


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all valid workbooks and quarantine the invalid files."""
    output_dir = new_scratch_path(spark, "ingest")
    return ingest_workbooks(inputs.read_workbooks(spark, data_dir), output_dir).records


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each workbook exactly once and return the cleaned records from the valid ones."""
    output_dir = new_scratch_path(spark, "upload-stream")
    stream_df = inputs.read_stream(spark, data_dir, "workbooks", WORKBOOK_SCHEMA)
    backlog_df = read_table(spark, data_dir, "workbooks")
    uploads.start_loading(
        repartition_small_input(stream_df, "workbook_id", backlog_df), output_dir
    ).awaitTermination()
    return uploads.read_cleaned_records(spark, output_dir)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all uploads for read errors, missing headers, invalid cells and duplicates."""
    audit_df = audit_workbooks(inputs.read_workbooks(spark, data_dir))
    return publish_table(audit_df, new_scratch_path(spark, "audit"), "audit")


def workbook_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema, with types and non-null counts, from files whose columns differ."""
    return infer_schema(inputs.read_workbooks(spark, data_dir))


def collapse_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each clinic-specific column to its mean or mode per episode."""
    output_dir = new_scratch_path(spark, "extra-columns")
    return collapse_workbooks(inputs.read_workbooks(spark, data_dir), output_dir)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for the record table and return its main findings."""
    return report_on_records(
        inputs.read_visits(spark, data_dir), new_scratch_path(spark, "report")
    )


def workbooks_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for the uploaded files and return its main findings."""
    return report_on_workbooks(
        inputs.read_workbooks(spark, data_dir), new_scratch_path(spark, "report")
    )


def workbooks_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature pipeline on the uploads and return each course with its encoded features."""
    output_dir = new_scratch_path(spark, "features")
    return publish_features_from_workbooks(
        inputs.read_workbooks(spark, data_dir), output_dir
    )
