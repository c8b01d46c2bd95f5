"""Ingest uploaded workbooks into a single typed record table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rehabtally.operators.reshape import get_existing_columns
from rehabtally.session import checkpoint, run_in_parallel
from rehabtally.sources import workbooks as sheets
from rehabtally.sources.tables import write_table
from rehabtally.sources.versions import new_version


class IngestResult(NamedTuple):
    """Ingestion output. Each file is in exactly one of ``accepted_files`` and ``quarantine``."""

    records: DataFrame
    accepted_files: DataFrame
    quarantine: DataFrame


def write_ingest_tables(workbooks: DataFrame, output_dir: str) -> IngestResult:
    """Parse each file once and write the record, accepted-file and quarantine tables."""
    parsed = checkpoint(sheets.parse_workbooks(workbooks))
    accepted_files = (
        parsed.filter(col("status") == sheets.OK)
        .groupBy("workbook_id")
        .agg(
            count_if(~sheets.is_file_row()).alias("n_records"),
            F.sum("n_bad_cells").alias("n_bad_cells"),
        )
    )
    file_names = workbooks.select(
        get_existing_columns(workbooks, ["workbook_id", "file_name"])
    )
    quarantine = file_names.join(sheets.get_rejected_files(parsed), "workbook_id")
    tables = run_in_parallel(
        workbooks.sparkSession,
        lambda: write_table(sheets.get_accepted_records(parsed), output_dir, "records"),
        lambda: write_table(accepted_files, output_dir, "accepted_files"),
        lambda: write_table(quarantine, output_dir, "quarantine"),
    )
    return IngestResult(*tables)


def ingest_workbooks(workbooks: DataFrame, output_dir: str) -> IngestResult:
    """Publish records from all valid files and quarantine the rest with a rejection reason."""
    with new_version(workbooks.sparkSession, output_dir) as version_dir:
        return write_ingest_tables(workbooks, version_dir)
