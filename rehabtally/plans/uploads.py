"""Audit and profile uploaded workbooks before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count_if,
    get,
    posexplode,
    sha2,
    when,
)

from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.tally import FrequencyTable
from rehabtally.session import checkpoint
from rehabtally.sources import workbooks as sheets


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Report each file's status, missing headers, record and bad-cell counts, and first upload."""
    is_record = when(col("status") != sheets.UNREADABLE, ~sheets.is_file_row())
    file_stats = (
        sheets.parse_workbooks(workbooks)
        .groupBy("workbook_id", "status")
        .agg(
            F.max("missing_headers").alias("missing_headers"),
            F.sum(is_record.cast("bigint")).alias("n_records"),
            F.sum("n_bad_cells").alias("n_bad_cells"),
        )
    )
    return file_stats.join(find_first_uploads(workbooks), "workbook_id")


def find_first_uploads(workbooks: DataFrame) -> DataFrame:
    """Map each file to the lowest workbook_id with identical content. Only digests are shuffled."""
    digests = checkpoint(
        workbooks.select("workbook_id", sha2("content", 256).alias("digest"))
    )
    first_uploads = digests.groupBy("digest").agg(
        F.min("workbook_id").alias("first_upload_id")
    )
    return join_lookups(digests, Lookup.of(first_uploads, ["digest"])).drop("digest")


def infer_schema(workbooks: DataFrame) -> DataFrame:
    """Infer the data type and count the populated cells for each header in the readable files."""
    index, header = col("index"), col("header")
    cell_text = get("texts", index)
    is_filled = sheets.is_filled(cell_text)
    is_numeric = is_filled & sheets.is_numeric(cell_text, get("is_number", index))
    counts = (
        sheets.read_sheet_rows(workbooks)
        .select("*", posexplode("headers").alias("index", "header"))
        .filter(
            sheets.is_filled(header) & (array_position("headers", header) == index + 1)
        )
        .groupBy(header)
        .agg(
            count_if(sheets.is_file_row()).alias("n_files"),
            count_if(is_filled).alias("n_filled"),
            count_if(is_numeric).alias("n_numeric"),
            bool_or(is_numeric & ~sheets.is_whole_number(cell_text)).alias(
                "has_fraction"
            ),
        )
    )
    inferred_type = (
        when(col("n_numeric") < col("n_filled"), "string")
        .when(col("has_fraction"), "double")
        .when(col("n_filled") > 0, "bigint")
    )
    return counts.withColumn("inferred_type", inferred_type).drop("has_fraction")


def with_row_id(records: DataFrame) -> DataFrame:
    """Replace workbook_id and sheet_row with a unique row_id that preserves their sort order.

    IDs use cumulative per-file offsets, so a large workbook_id cannot cause an overflow.
    """
    by_file = records.groupBy(col("workbook_id").alias("value"))
    max_sheet_rows = FrequencyTable.from_counts(
        by_file.agg(F.max("sheet_row").alias("n"))
    )
    offsets = max_sheet_rows.with_sums_below(start=col("n")).lookup(
        "workbook_id", start=col("start")
    )
    with_offsets = join_lookups(records, offsets)
    row_id = (col("start") + col("sheet_row")).alias("row_id")
    return with_offsets.select(row_id, "*").drop("workbook_id", "sheet_row", "start")
