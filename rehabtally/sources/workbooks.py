"""Parse uploaded workbooks into sheet rows, typed records and a validation status per file.

Each file is parsed by a single task with no shuffle, so loading scales with the number of files.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rehabtally.operators.reshape import literal_array
from rehabtally.schema import INTEGER_COLUMNS, KEY_HEADERS, SHEET_HEADERS
from rehabtally.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

OK = "ok"
UNREADABLE = "unreadable"
MISSING_KEY_HEADER = "missing_key_header"
CLASHING_ID = "clashing_id"

_CLASH_REASON = "Its name gives the same id as "

# Strings that spreadsheet and statistics programs use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Read untyped rows from each file's first sheet, dropping rows with only missing values.

    If the input has a ``clashes_with`` column, files where it is set are not opened.
    """
    if "clashes_with" in workbooks.columns:
        error = concat(lit(_CLASH_REASON), "clashes_with")
        collision_rows = workbooks.filter(error.isNotNull()).select(
            "workbook_id", lit(xlsx.HEADER_ROW).alias("sheet_row"), error.alias("error")
        )
        sheet_rows = read_sheet_rows(
            workbooks.filter(error.isNull()).drop("clashes_with")
        )
        return sheet_rows.unionByName(collision_rows, allowMissingColumns=True)
    raw_rows = workbooks.select("workbook_id", "content").mapInArrow(
        xlsx.read_sheets, from_arrow_schema(xlsx.ROW_SCHEMA)
    )
    return raw_rows.filter(is_file_row() | exists("texts", is_filled))


def is_file_row() -> Column:
    """Return whether a sheet row holds file-level metadata rather than a record."""
    return col("sheet_row") == xlsx.HEADER_ROW


def is_filled(text: Column) -> Column:
    return text.isNotNull() & ~array_contains(
        literal_array(MISSING_MARKERS, "string"), text
    )


def is_numeric(text: Column, is_number: Column) -> Column:
    """Return whether a cell is a number or a string containing only ASCII digits."""
    return is_number | text.rlike(r"\A[0-9]+\z")


def is_whole_number(text: Column) -> Column:
    return coalesce(text.try_cast("double") % 1 == 0, lit(False))


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Validate each file against the record schema and cast its rows. Supports streaming input."""
    return cast_sheet_rows(read_sheet_rows(workbooks))


def cast_sheet_rows(sheet_rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each row with its file status, n_bad_cells, the 13 record columns and ``extra_cols``.

    Columns whose header is missing are null. The file metadata row carries missing_headers and,
    for rejected files, the rejection reason.
    """
    is_unreadable = col("error").isNotNull()
    missing_keys = array_except(lit(list(KEY_HEADERS)), "headers")
    status = (
        when(col("error").startswith(_CLASH_REASON), CLASHING_ID)
        .when(is_unreadable, UNREADABLE)
        .when(size(missing_keys) > 0, MISSING_KEY_HEADER)
    )
    reason = coalesce(
        "error", concat(lit("Row 1 lacks "), array_join(missing_keys, ", "))
    )
    missing_headers = array_join(
        array_except(lit(sorted(SHEET_HEADERS)), "headers"), ","
    )
    int_headers = [
        header for header, name in SHEET_HEADERS.items() if name in INTEGER_COLUMNS
    ]
    num_bad_cells = sum(
        (_text_cell(h).isNotNull() & _integer_cell(h).isNull()).cast("bigint")
        for h in int_headers
    )
    return sheet_rows.select(
        "workbook_id",
        "sheet_row",
        status.otherwise(OK).alias("status"),
        when(is_file_row() & status.isNotNull(), reason).alias("reason"),
        when(is_file_row(), missing_headers).alias("missing_headers"),
        when(~is_unreadable, num_bad_cells).alias("n_bad_cells"),
        *(
            (
                _integer_cell(header) if header in int_headers else _text_cell(header)
            ).alias(name)
            for header, name in SHEET_HEADERS.items()
        ),
        *extra_cols,
    )


def extra_cells() -> Column:
    """Return a row's non-missing cells in clinic-specific columns as (header, text, is_numeric)."""

    def to_cell_struct(header: Column, index: Column) -> Column:
        text = get("texts", index)
        is_leftmost = array_position("headers", header) == index + 1
        is_extra = (
            ~header.isin(*SHEET_HEADERS)
            & is_filled(header)
            & is_leftmost
            & is_filled(text)
        )
        numeric_flag = is_numeric(text, get("is_number", index)).alias("is_numeric")
        return when(
            is_extra, struct(header.alias("header"), text.alias("text"), numeric_flag)
        )

    return array_compact(transform("headers", to_cell_struct))


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from accepted files, keyed by workbook_id and sheet_row."""
    accepted_df = parsed_df.filter(~is_file_row() & (col("status") == OK))
    return accepted_df.drop("status", "reason", "missing_headers", "n_bad_cells")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the workbook_id, status and reason for each file that cannot be loaded."""
    rejected_df = parsed_df.filter(is_file_row() & (col("status") != OK))
    return rejected_df.select("workbook_id", "status", "reason")


def _get_by_header(header: str, array_col: str) -> Column:
    """Return the element of ``array_col`` at the index of the first occurrence of ``header``."""
    return get(array_col, array_position("headers", header).cast("int") - 1)


def _text_cell(header: str) -> Column:
    text = _get_by_header(header, "texts")
    return when(is_filled(text), text)


def _integer_cell(header: str) -> Column:
    # Cast via decimal to accept "54.0" without losing precision on IDs too long for a double.
    text = _get_by_header(header, "texts")
    is_integer = is_numeric(
        text, _get_by_header(header, "is_number")
    ) & is_whole_number(text)
    return when(is_integer, text.try_cast("decimal(38,0)").try_cast("bigint"))
