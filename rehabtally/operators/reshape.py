"""Helpers for selecting columns and reshaping between wide and long formats."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, lit
from pyspark.sql.types import DataType, NumericType
from pyspark.sql.pandas.types import to_arrow_schema

from rehabtally.functions.stats import finite_or_null


def get_columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of columns of a given type, such as ``NumericType``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        reduce(operator.and_, (col(c).isNotNull() for c in columns), lit(True))
    )


def to_comparable_value(df: DataFrame, column: str) -> Column:
    """Normalize a column for counting or comparison: numbers become finite doubles or null."""
    is_numeric = isinstance(df.schema[column].dataType, NumericType)
    return finite_or_null(col(column)).alias(column) if is_numeric else col(column)


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to rows of ``keep``, column_name and value (see :func:`to_comparable_value`)."""
    return df.unpivot(
        list(keep),
        [to_comparable_value(df, name) for name in columns],
        "column_name",
        "value",
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count ``n``."""
    return df.groupBy(*df.columns).agg(count("*").alias("n"))


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the tables by name, prepending ``label_column`` with each row's source table name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def create_literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a table of constants embedded in the plan, so reading it starts no Python worker."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def create_typed_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a table like :func:`create_literal_table`, but with an explicit DDL schema.

    Use this when the rows may be too few or too sparse for schema inference.
    """
    struct_type = DataType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def fill_missing_keys(
    df: DataFrame, key: str, expected_keys: Sequence, zeros: Sequence[str] = ()
) -> DataFrame:
    """Return one row per expected key. Missing keys get 0 in ``zeros`` and null elsewhere."""
    keys_df = create_literal_table(df.sparkSession, **{key: list(expected_keys)})
    return keys_df.join(df, key, "left").fillna(0, list(zeros))
