"""Data quality reports: profiles, and values merged or discarded by cleaning and aggregation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rehabtally.functions.text import normalize_text
from rehabtally.operators.collapse import (
    mode_stats_from_counts,
    keep_first_per_value,
    keep_first,
    mode_stats,
)
from rehabtally.operators.distribution import describe
from rehabtally.operators.grouping import PartitionedGroups
from rehabtally.operators.profile import profile_columns, count_missing_values
from rehabtally.operators.ranking import with_competition_rank
from rehabtally.operators.reshape import (
    count_row_occurrences,
    drop_nulls,
    create_literal_table,
    melt,
    get_existing_columns,
    union_with_label,
)
from rehabtally.operators.tally import FrequencyTable
from rehabtally.plans.grains import with_clean_treatment
from rehabtally.schema import EPISODE_KEY, MEASURES, RECORD_COLUMNS, UNKNOWN

PATIENT_ATTRIBUTES = ("sex", "blood_type", "nationality")


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each table's numeric columns."""
    numeric_cols = {
        g: get_existing_columns(df, ("patient_id", "sessions", *MEASURES))
        for g, df in tables.items()
    }
    unpivoted = union_with_label(
        {g: melt(df, numeric_cols[g]) for g, df in tables.items()}, "grain"
    )
    summaries = describe(
        FrequencyTable.of(unpivoted, "value", by=["grain", "column_name"])
    )
    grains, column_names = zip(
        *((g, name) for g, names in numeric_cols.items() for name in names)
    )
    expected_keys = create_literal_table(
        summaries.sparkSession, grain=grains, column_name=column_names
    )
    return expected_keys.join(summaries, expected_keys.columns, "left").fillna(0, "n")


def profile_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type, populated count and exact distinct count of each table's columns."""
    return union_with_label(
        {g: profile_columns(df.drop("row_id")) for g, df in tables.items()}, "grain"
    )


def count_category_values(episodes: DataFrame, courses: DataFrame) -> DataFrame:
    """Count each treatment, blood type and diagnosis, ranked by descending frequency."""
    unpivoted_by_grain = {
        "episodes": melt(episodes, ["treatment", "blood_type"]),
        "courses": melt(courses, ["treatment", "diagnoses"]),
    }
    counts = count_row_occurrences(
        drop_nulls(union_with_label(unpivoted_by_grain, "grain"), ["value"])
    )
    return with_competition_rank(
        counts, -col("n"), "frequency_rank", by=["grain", "column_name"]
    )


def get_diagnosis_review_rows(
    cleaned: DataFrame, min_distinct: int = 1, dealt: PartitionedGroups | None = None
) -> DataFrame:
    """Return the first record per diagnosis in episodes with ``min_distinct`` or more diagnoses."""
    return keep_first_per_value(
        cleaned, EPISODE_KEY, "diagnoses", "row_id", min_distinct, dealt
    )


def find_diagnosis_conflicts(cleaned: DataFrame) -> DataFrame:
    """Find episodes with conflicting diagnoses and report the one that aggregation keeps."""
    return (
        mode_stats(cleaned, EPISODE_KEY, "diagnoses")
        .filter(col("n_values") > 1)
        .select(
            *EPISODE_KEY,
            col("n_rows").alias("n_records"),
            col("n_values").alias("n_diagnoses"),
            col("usual_value").alias("kept_diagnoses"),
            col("n_other").alias("n_overruled"),
        )
    )


def find_patient_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Find patients with conflicting values for an attribute that should be constant."""
    unpivoted = drop_nulls(
        melt(records, PATIENT_ATTRIBUTES, keep=["patient_id"]), ["value"]
    )
    attribute_stats = mode_stats(unpivoted, ["patient_id", "column_name"], "value")
    return attribute_stats.filter(col("n_values") > 1).drop("n_rows", "n_usual")


def summarize_treatment_spellings(records: DataFrame) -> DataFrame:
    """Return the number of raw spellings and the most frequent one for each cleaned treatment."""
    raw_counts = count_row_occurrences(records.select("treatment"))
    spelling_counts = with_clean_treatment(
        raw_counts.withColumn("spelling", col("treatment"))
    )
    return mode_stats_from_counts(spelling_counts, ["treatment"], "spelling").select(
        "treatment",
        col("n_rows").alias("n_records"),
        col("n_values").alias("n_spellings"),
        col("usual_value").alias("usual_spelling"),
        "n_usual",
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, returning the first occurrence of each with its number of copies."""
    return keep_first(records, RECORD_COLUMNS, "row_id", count_as="n_copies")


def count_missing_by_department(records: DataFrame) -> DataFrame:
    """Count null and blank values per normalized department and column."""
    columns = [name for name in RECORD_COLUMNS if name != "department"]
    # Pre-aggregate by raw department so normalization runs per spelling rather than per record.
    return (
        count_missing_values(records, columns, by=["department"])
        .withColumn("department", normalize_text(coalesce("department", lit(UNKNOWN))))
        .groupBy("department", "column_name")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_null", "n_blank")))
        .withColumn("missing_share", (col("n_null") + col("n_blank")) / col("n_rows"))
    )
