"""Column expressions shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def group_key(label: Column | str) -> Column:
    """Build a null-safe string join and sort key. Nulls form their own group and sort last."""
    return coalesce(concat(lit("="), label), lit("~"))


def deterministic_uniform(salt: str, *keys: Column | str) -> Column:
    """Hash the salt and keys to a uniform value in (0, 1) that is reproducible across runs."""
    return (shiftrightunsigned(xxhash64(lit(salt), *keys), 12) + 0.5) / 2.0**52


def wrap_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add helper columns without name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in helper_cols.items())
    )


def unwrap_rows(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``result_cols``, replacing same-named input columns."""
    result_cols = result_cols or {}
    names = df.schema["row"].dataType.names
    row_cols = (
        col("row")[name].alias(name)
        for name in names
        if name.lower() not in result_cols
    )
    return df.select(
        *row_cols, *(column.alias(name) for name, column in result_cols.items())
    )
