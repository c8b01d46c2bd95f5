"""Queries that clean, aggregate and profile the record table."""

from pyspark.sql import DataFrame, SparkSession

from rehabtally.operators import sketches
from rehabtally.operators.misspellings import suggest_spellings
from rehabtally.operators.reshape import count_row_occurrences, drop_nulls
from rehabtally.operators.transliterate import transliterate
from rehabtally.plans import grains, quality
from rehabtally.plans.grains import (
    clean_records,
    to_courses,
    to_episodes,
    with_clean_treatment,
)
from rehabtally.queries import inputs
from rehabtally.schema import RECORD_COLUMNS, TEXT_ATTRIBUTES
from rehabtally.sources.tables import read_table, repartition_small_input

# Midpoint between the frequent-value threshold (0.2%) and the noise threshold (0.1%).
_MIN_REPORTED_SHARE = 0.0015


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with normalized treatment names and numbers parsed from text columns."""
    return inputs.load_cleaned_visits(spark, data_dir)


def collapse_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records to one row per patient, treatment and planned length."""
    return inputs.load_episodes(spark, data_dir, *TEXT_ATTRIBUTES)


def collapse_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records to one row per patient and treatment, averaging the planned length."""
    return inputs.load_courses(spark, data_dir, *TEXT_ATTRIBUTES)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw and episode-level numeric columns: count, mean, spread and exact quartiles."""
    raw_df = read_table(spark, data_dir, "visits")
    return quality.describe_numeric(
        {"raw": raw_df, "episodes": inputs.load_episodes(spark, data_dir)}
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, non-null count and distinct count at all three grains."""
    raw_df = inputs.read_visits(spark, data_dir)
    cleaned_df = clean_records(raw_df).drop("row_id")
    partitioned_df = grains.repartition_by_course(cleaned_df)
    episodes = to_episodes(cleaned_df, dealt=partitioned_df)
    courses = to_courses(cleaned_df, dealt=partitioned_df)
    return quality.profile_schemas(
        {"raw": raw_df, "episodes": episodes, "courses": courses}
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for treatments, blood types and diagnoses."""
    return quality.count_category_values(
        inputs.load_episodes(spark, data_dir, "blood_type"),
        inputs.load_courses(spark, data_dir, "diagnoses"),
    )


def diagnosis_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per distinct diagnosis in each episode that has a diagnosis."""
    return quality.get_diagnosis_review_rows(
        inputs.load_cleaned_visits(spark, data_dir)
    )


def diagnosis_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes whose records have conflicting diagnoses."""
    return quality.find_diagnosis_conflicts(inputs.load_cleaned_visits(spark, data_dir))


def patient_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with conflicting values for sex, blood type or nationality."""
    return quality.find_patient_attribute_conflicts(
        read_table(spark, data_dir, "visits")
    )


def treatment_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw spellings that map to each normalized treatment name."""
    return quality.summarize_treatment_spellings(read_table(spark, data_dir, "visits"))


def treatment_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized treatment name, suggesting a more frequent one for likely typos."""
    names = with_clean_treatment(inputs.read_visits(spark, data_dir)).select(
        "treatment"
    )
    suggestions = suggest_spellings(
        count_row_occurrences(drop_nulls(names, ["treatment"]))
    )
    return suggestions.withColumnsRenamed({"name": "treatment", "n": "n_records"})


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record in each group of exact duplicates, with its number of copies."""
    return quality.find_duplicate_records(read_table(spark, data_dir, "visits"))


def missingness_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by department and column."""
    return quality.count_missing_by_department(read_table(spark, data_dir, "visits"))


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate the text columns of all records from any script to lowercase ASCII."""
    return transliterate(
        inputs.read_visits(spark, data_dir), ("treatment", *TEXT_ATTRIBUTES)
    )


def romanized_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build episodes from domestic and foreign records, matching treatments across scripts."""
    branch_visits = repartition_small_input(
        read_table(spark, data_dir, "branch_visits"), "row_id"
    )
    return grains.to_romanized_episodes(
        inputs.read_visits(spark, data_dir).unionByName(branch_visits)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the raw columns to size vocabularies before encoding."""
    return sketches.approx_distinct(
        read_table(spark, data_dir, "visits"), RECORD_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent patients, treatments, diagnoses, sites and condition lists."""
    columns = ("patient_id", "treatment", "diagnoses", "sites", "conditions")
    return sketches.approx_frequent(
        inputs.load_cleaned_visits(spark, data_dir), columns, _MIN_REPORTED_SHARE
    )
