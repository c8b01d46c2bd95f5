"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rehabtally.queries.sql import load_query_sql
from rehabtally.session import TASK_ROWS_SETTING

# Force small test inputs through the code paths designed for billions of rows.
SCALE_OUT_CONF = {TASK_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_df(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def write_parquet(path: Path, schema: StructType, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def run_duckdb_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(load_query_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(row[name], expected_row[name], name) for name in row
        ), f"{row} != {expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        child_total = sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with override_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_shuffle_records(plan)


@contextmanager
def override_conf(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: dict) -> Sequence:
    exact_values = [
        repr(value) for value in row.values() if isinstance(value, str | int | list)
    ]
    rounded_floats = [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]
    return exact_values, str(row.get("day")), rounded_floats


def _values_match(actual: object, expected: object, column: str) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        # Tail probabilities and densities must be accurate near zero: use only relative tolerance.
        abs_tol = 0.0 if column in ("p", "density") else 1e-9
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=abs_tol)
    return actual == expected and type(actual) is type(expected)
