"""Table profiling: non-null, missing and distinct value counts per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from rehabtally.functions.text import is_blank
from rehabtally.operators.reshape import (
    get_columns_of_type,
    count_row_occurrences,
    create_literal_table,
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute data_type, n_rows, n_filled and the exact n_distinct per column in one scan."""
    string_values = array(*(col(name).cast("string") for name in df.columns))
    totals = (
        count_row_occurrences(
            df.select(posexplode(string_values).alias("index", "value"))
        )
        .groupBy("index")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(col("value").isNotNull(), col("n"))).alias("n_filled"),
            count("value").alias("n_distinct"),
        )
    )
    names, data_types = zip(*df.dtypes)
    schema_df = create_literal_table(
        df.sparkSession,
        index=range(len(names)),
        column_name=names,
        data_type=data_types,
    )
    return schema_df.join(totals, "index", "left").drop("index").fillna(0)


def count_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_rows, n_null and n_blank (whitespace-only strings) per group and column."""
    string_columns = get_columns_of_type(df, StringType)
    column_counts = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
            count_if(
                is_blank(col(name)) if name in string_columns else lit(False)
            ).alias("n_blank"),
        )
        for name in columns
    )
    wide = df.groupBy(*by).agg(array(*column_counts).alias("_columns"))
    return wide.select(*by, inline("_columns"))
