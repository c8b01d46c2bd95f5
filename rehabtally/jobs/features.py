"""Feature engineering jobs that write train and test tables and save an encoder for new courses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rehabtally.jobs.ingest import write_ingest_tables
from rehabtally.operators.encoding import FeatureEncoder
from rehabtally.operators.split import TEST, TRAIN
from rehabtally.plans import modelling
from rehabtally.plans.grains import clean_records, to_courses
from rehabtally.plans.quality import describe_numeric, profile_schemas
from rehabtally.plans.referrals import encode_referrals
from rehabtally.schema import COURSE_KEY, REFERRAL_SCHEMA, VISIT_SCHEMA, require_columns
from rehabtally.session import run_in_parallel
from rehabtally.sources.tables import publish_table, write_table
from rehabtally.sources.versions import get_current_version, new_version

# Non-feature columns, and features that the encoder does not require.
OPTIONAL_COLUMNS = (
    "row_id",
    "sex",
    "blood_type",
    "nationality",
    "age",
    "sites",
    "department",
)


def publish_features_from_records(
    records: DataFrame, output_dir: str, wide_vectors: bool = False
) -> DataFrame:
    """Publish train and test features, the encoder fitted on the train split, and input profiles.

    Returns each course with its split and its raw and encoded features. ``wide_vectors`` writes
    plain structs instead of MLlib vectors, both here and whenever the saved encoder is reused.
    """
    require_columns(records, VISIT_SCHEMA, optional=OPTIONAL_COLUMNS)
    with new_version(records.sparkSession, output_dir) as version_dir:
        return _write_features(records, version_dir, wide_vectors)


def publish_features_from_workbooks(
    workbooks: DataFrame, output_dir: str, wide_vectors: bool = False
) -> DataFrame:
    """Ingest workbooks and publish the record, quarantine and feature tables as one version."""
    with new_version(workbooks.sparkSession, output_dir) as version_dir:
        records = write_ingest_tables(workbooks, version_dir).records
        return _write_features(
            records.drop("workbook_id", "sheet_row"), version_dir, wide_vectors
        )


def publish_encoder(encoder: FeatureEncoder, output_dir: str) -> None:
    with new_version(encoder.vocabulary.sparkSession, output_dir) as version_dir:
        encoder.save(f"{version_dir}/preparation")


def load_encoder(spark: SparkSession, encoder_dir: str) -> FeatureEncoder:
    """Load the encoder saved under ``encoder_dir`` by the latest completed run."""
    return FeatureEncoder.load(
        spark, f"{get_current_version(spark, encoder_dir)}/preparation"
    )


def publish_referral_features(
    referrals: DataFrame, encoder_dir: str, output_dir: str
) -> DataFrame:
    """Encode referrals with the encoder saved under ``encoder_dir`` and publish the result."""
    require_columns(referrals, REFERRAL_SCHEMA, optional=OPTIONAL_COLUMNS)
    encoder = load_encoder(referrals.sparkSession, encoder_dir)
    return publish_table(
        encode_referrals(referrals, encoder), output_dir, "referral_features"
    )


def _write_features(
    records: DataFrame, version_dir: str, wide_vectors: bool
) -> DataFrame:
    courses = write_table(to_courses(clean_records(records)), version_dir, "courses")
    profile = profile_schemas({"raw": records, "courses": courses})
    encoded, *_ = run_in_parallel(
        records.sparkSession,
        lambda: _write_encoded(courses, version_dir, wide_vectors),
        lambda: write_table(profile, version_dir, "schema_profile"),
        lambda: write_table(
            describe_numeric({"raw": records}), version_dir, "describe_numeric"
        ),
    )
    return modelling.with_short_slot_names(encoded)


def _write_encoded(
    courses: DataFrame, version_dir: str, wide_vectors: bool
) -> DataFrame:
    model_input = write_table(
        modelling.build_model_input(courses), version_dir, "model_input"
    )
    dataset = modelling.with_split(model_input).select(
        *COURSE_KEY, "split", *model_input.drop(*COURSE_KEY).columns
    )
    encoder = modelling.fit_encoder(dataset.filter(col("split") == TRAIN))
    encoder = replace(encoder, wide_vectors=wide_vectors)
    encoded = write_table(encoder.transform(dataset), version_dir, "encoded_courses")

    def write_split(split: str) -> None:
        split_df = encoded.filter(col("split") == split)
        vectors = split_df.select(
            *COURSE_KEY, encoder.vector().alias("features"), "label"
        )
        write_table(vectors, version_dir, split)

    run_in_parallel(
        courses.sparkSession,
        lambda: write_split(TRAIN),
        lambda: write_split(TEST),
        lambda: encoder.save(f"{version_dir}/preparation"),
    )
    return encoded
