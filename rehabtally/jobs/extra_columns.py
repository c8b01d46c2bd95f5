"""Build episode and course tables that include the extra spreadsheet columns added by clinics."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    inline,
    map_from_entries,
    struct,
    when,
)

from rehabtally.operators.collapse import collapse
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.operators.reshape import create_typed_table
from rehabtally.plans.grains import clean_records, to_courses, to_episodes
from rehabtally.schema import COURSE_KEY, EPISODE_KEY
from rehabtally.session import run_in_parallel
from rehabtally.sources import workbooks as sheets
from rehabtally.sources.tables import write_table
from rehabtally.sources.versions import new_version


def collapse_workbooks(
    workbooks: DataFrame, output_dir: str, max_columns: int = 10_000
) -> DataFrame:
    """Publish ``episodes`` and ``courses`` with one column per extra header added by a clinic.

    Columns that are numeric in all files are aggregated by mean, and the rest by mode. The
    ``extra_columns`` table maps headers to column names. Raises ``ValueError`` for more than
    ``max_columns`` extra headers. Returns one row per episode and populated extra header.
    """
    spark = workbooks.sparkSession
    with new_version(spark, output_dir) as version_dir:
        extras = sheets.extra_cells().alias("extras")
        typed_rows = sheets.cast_sheet_rows(sheets.read_sheet_rows(workbooks), extras)
        records = write_table(
            clean_records(sheets.get_accepted_records(typed_rows)),
            version_dir,
            "records",
        )
        cells = records.select(*EPISODE_KEY, inline("extras"))
        is_numeric = bool_and("is_numeric").alias("is_numeric")
        header_lookup = Lookup.of(cells.groupBy("header").agg(is_numeric), ["header"])
        if header_lookup.size.rows > max_columns:
            raise ValueError(
                f"The files have {header_lookup.size.rows} different extra headers"
            )
        numeric_flags = dict(sorted(header_lookup.table.collect()))
        column_names = _sanitize_column_names(list(numeric_flags))
        extra_values = join_lookups(cells.drop("is_numeric"), header_lookup).select(
            *EPISODE_KEY,
            "header",
            when(col("is_numeric"), col("text").try_cast("double")).alias("mean_value"),
            when(~col("is_numeric"), col("text")).alias("usual_value"),
        )

        def write_grain(
            grain: str, keys: Sequence[str], base_df: DataFrame
        ) -> DataFrame:
            grain_values = extra_values.select(
                *keys, "header", "mean_value", "usual_value"
            )
            aggregated = collapse(grain_values, [*keys, "header"], "n_filled")
            aggregated = write_table(aggregated, version_dir, f"{grain}_extras")
            write_table(
                _join_extra_columns(
                    base_df, aggregated, keys, column_names, numeric_flags
                ),
                version_dir,
                f"{grain}s",
            )
            return aggregated

        column_mapping = [
            {"header": h, "column": column_names[h], "is_numeric": numeric_flags[h]}
            for h in numeric_flags
        ]
        column_mapping = create_typed_table(
            spark, column_mapping, "header string, column string, is_numeric boolean"
        )
        episode_extras, *_ = run_in_parallel(
            spark,
            lambda: write_grain("episode", EPISODE_KEY, to_episodes(records)),
            lambda: write_grain("course", COURSE_KEY, to_courses(records)),
            lambda: write_table(column_mapping, version_dir, "extra_columns"),
        )
        return episode_extras


def _sanitize_column_names(headers: Sequence[str]) -> dict[str, str]:
    """Map headers to names that need no quoting and are unique ignoring case, as Spark requires."""
    headers_by_name: dict[str, str] = {}
    for header in headers:
        name = "extra_" + re.sub(r"\W", "_", header.lower())
        while name in headers_by_name:
            name += "_"
        headers_by_name[name] = header
    return {header: name for name, header in headers_by_name.items()}


def _join_extra_columns(
    base_df: DataFrame,
    extras_df: DataFrame,
    join_keys: Sequence[str],
    column_names: Mapping[str, str],
    is_numeric: Mapping[str, bool],
) -> DataFrame:
    entry = struct("header", struct("mean_value", "usual_value"))
    extras_by_key = extras_df.groupBy(*join_keys).agg(
        map_from_entries(collect_list(entry)).alias("extras")
    )
    columns = (
        col("extras")[header][
            "mean_value" if is_numeric[header] else "usual_value"
        ].alias(name)
        for header, name in column_names.items()
    )
    return base_df.join(extras_by_key, list(join_keys), "left").select(
        *base_df.columns, *columns
    )
