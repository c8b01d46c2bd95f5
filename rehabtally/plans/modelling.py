"""Transform courses into training data for the session count models.

Step order affects the output. Rare values are relabelled before text normalization, so a rare
diagnosis becomes 'diger' while a rare treatment, which is not normalized again, stays 'Diğer'.
Likewise, a null list becomes 'bilinmiyor', while a null with no group mode becomes 'Bilinmiyor'.

Relabelling uses the target (planned session count), and both relabelling and imputation run on all
courses before any split. This leakage makes holdout errors somewhat optimistic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rehabtally.functions.text import normalize_text
from rehabtally.operators.encoding import FeatureEncoder
from rehabtally.operators.impute import (
    fill_with_group_modes,
    group_modes,
    relabel_singletons,
)
from rehabtally.operators.reshape import drop_nulls, get_existing_columns
from rehabtally.operators.split import split_label
from rehabtally.schema import COURSE_KEY, OTHER, STANDARD_SESSIONS, UNKNOWN
from rehabtally.session import checkpoint
from rehabtally.sources.tables import write_scratch_table

# Model input columns, in feature vector order.
NUMERIC_INPUTS = ("age", "condition_count", "minutes")
IMPUTED_BY_TREATMENT = ("diagnoses", "sites", "department")
IMPUTED_AS_UNKNOWN = ("allergies", "conditions")
TEXT_INPUTS = (*IMPUTED_BY_TREATMENT, *IMPUTED_AS_UNKNOWN)
CATEGORICAL_INPUTS = ("treatment_label", *TEXT_INPUTS)


def with_rare_labels(courses: DataFrame) -> DataFrame:
    """Add treatment_label and diagnoses_label, using 'other' for singletons on standard courses."""
    return relabel_singletons(
        courses,
        COURSE_KEY,
        {"treatment": "treatment_label", "diagnoses": "diagnoses_label"},
        OTHER,
        where=col("sessions") == STANDARD_SESSIONS,
    )


def normalize_text_inputs(df: DataFrame) -> DataFrame:
    """Normalize text inputs as whole strings. Null allergies and conditions become 'unknown'."""
    imputed = df.fillna(UNKNOWN, get_existing_columns(df, IMPUTED_AS_UNKNOWN))
    return imputed.withColumns(
        {
            name: normalize_text(col(name))
            for name in get_existing_columns(df, TEXT_INPUTS)
        }
    )


def compute_treatment_modes(courses: DataFrame) -> DataFrame:
    """Compute the per-treatment modes used to impute diagnoses, sites and department."""
    modes = group_modes(
        _prepare_labelled_courses(courses),
        "treatment_label",
        IMPUTED_BY_TREATMENT,
        UNKNOWN,
    )
    return modes.withColumnRenamed("n_rows", "n_courses")


def build_model_input(courses: DataFrame) -> DataFrame:
    """Return the label, numeric inputs and imputed categories of each course with a session count.

    Input columns missing from ``courses`` are skipped. ``courses`` is scanned several times, a few
    columns at a time, so it should be a materialized table.
    """
    labelled = write_scratch_table(_prepare_labelled_courses(courses))
    imputed = fill_with_group_modes(
        labelled,
        "treatment_label",
        get_existing_columns(courses, IMPUTED_BY_TREATMENT),
        UNKNOWN,
    )
    input_cols = get_existing_columns(imputed, (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS))
    return with_label(imputed).select(*COURSE_KEY, "label", *input_cols)


def build_classifier_input(courses: DataFrame) -> DataFrame:
    """Build the classifier input, with label 1 for standard-length courses and 0 otherwise.

    Unlike :func:`build_model_input`, this does not relabel singleton values. Relabelling applies
    only to standard courses, so it would leak the target.
    """
    labelled = normalize_text_inputs(with_label(courses)).withColumn(
        "treatment_label", col("treatment")
    )
    label = (col("label") == STANDARD_SESSIONS).cast("double").alias("label")
    return labelled.select(
        *COURSE_KEY,
        label,
        *get_existing_columns(labelled, (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS))
    )


def with_label(courses: DataFrame) -> DataFrame:
    """Drop courses with null ``sessions`` and rename that column to ``label``."""
    return drop_nulls(courses, ["sessions"]).withColumnRenamed("sessions", "label")


def with_split(labelled: DataFrame) -> DataFrame:
    """Add a course-level ``split`` to a materialized table. A patient may appear in both splits."""
    return labelled.withColumn("split", split_label(labelled, COURSE_KEY))


def with_patient_split(labelled: DataFrame) -> DataFrame:
    """Add a patient-level ``split`` that holds out all courses of 20% of the patients."""
    patients = checkpoint(labelled.select("patient_id").distinct())
    return labelled.withColumn("split", split_label(patients, ["patient_id"]))


def fit_encoder(train: DataFrame) -> FeatureEncoder:
    """Fit scaling and one-hot encoding on the model inputs present in ``train``."""
    numeric_cols = get_existing_columns(train, NUMERIC_INPUTS)
    categorical_cols = get_existing_columns(train, CATEGORICAL_INPUTS)
    return FeatureEncoder.fit(train, numeric_cols, categorical_cols)


def with_short_slot_names(encoded: DataFrame) -> DataFrame:
    """Rename treatment_label_slot to treatment_slot, the name used in published tables."""
    return encoded.withColumnRenamed("treatment_label_slot", "treatment_slot")


def _prepare_labelled_courses(courses: DataFrame) -> DataFrame:
    selected_cols = get_existing_columns(
        courses, (*COURSE_KEY, "sessions", *NUMERIC_INPUTS, *TEXT_INPUTS)
    )
    labelled = with_rare_labels(courses.select(selected_cols)).drop("diagnoses")
    return normalize_text_inputs(
        labelled.withColumnRenamed("diagnoses_label", "diagnoses")
    )
