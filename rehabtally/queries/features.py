"""Queries for feature engineering, referral encoding and model training."""

from pyspark.sql import DataFrame, SparkSession

from rehabtally.jobs import features, models
from rehabtally.operators.contingency import cramers_v
from rehabtally.plans import modelling, referrals
from rehabtally.plans.modelling import CATEGORICAL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS
from rehabtally.queries import inputs
from rehabtally.schema import COURSE_KEY, REFERRAL_SCHEMA
from rehabtally.session import checkpoint, new_scratch_path
from rehabtally.sources.tables import write_scratch_table
from rehabtally.streaming.referrals import start_encoding
from rehabtally.streaming.sinks import read_committed_rows


def collapse_rare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's treatment and diagnosis, relabelling singletons on standard courses."""
    courses = inputs.load_courses(spark, data_dir, "diagnoses").drop(*NUMERIC_INPUTS)
    return modelling.with_rare_labels(write_scratch_table(courses)).drop("diagnoses")


def treatment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent diagnosis, sites and department for each treatment."""
    courses = inputs.load_courses(spark, data_dir, *modelling.IMPUTED_BY_TREATMENT)
    return modelling.compute_treatment_modes(
        write_scratch_table(courses.drop(*NUMERIC_INPUTS))
    )


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's label, three numeric inputs and six imputed categorical inputs."""
    return modelling.build_model_input(_materialize_courses(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled courses deterministically into exactly 80% train and 20% test."""
    return modelling.with_split(_checkpoint_labels(spark, data_dir))


def patient_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the courses by patient, so models can be evaluated on unseen patients."""
    return modelling.with_patient_split(_checkpoint_labels(spark, data_dir))


def feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feature pipeline on the visit records and return the encoded courses."""
    output_path = new_scratch_path(spark, "features")
    return features.publish_features_from_records(
        inputs.read_visits(spark, data_dir), output_path
    )


def numeric_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the fill value, centre and scale of each numeric input on all courses."""
    numeric_inputs = modelling.with_label(inputs.load_courses(spark, data_dir)).select(
        *NUMERIC_INPUTS
    )
    return features.load_encoder(spark, _fit_and_save(numeric_inputs)).scaling_table()


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each categorical input's one-hot vocabulary and fill value on all courses."""
    categorical_inputs = model_input(spark, data_dir).select(*CATEGORICAL_INPUTS)
    return features.load_encoder(spark, _fit_and_save(categorical_inputs)).vocabulary


def referral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every referral with a saved encoder fitted on all labelled courses."""
    encoder_path = _fit_and_save(model_input(spark, data_dir))
    return features.publish_referral_features(
        inputs.read_referrals(spark, data_dir),
        encoder_path,
        new_scratch_path(spark, "referral-features"),
    ).drop("features")


def stream_referral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode referrals as in :func:`referral_features`, reading them as a stream."""
    encoder_path = _fit_and_save(model_input(spark, data_dir))
    referral_stream = inputs.read_stream(spark, data_dir, "referrals", REFERRAL_SCHEMA)
    output_path = new_scratch_path(spark, "referral-stream")
    start_encoding(referral_stream, encoder_path, output_path).awaitTermination()
    return read_committed_rows(spark, output_path).drop("features")


def referral_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals with categories outside the vocabulary of the labelled courses."""
    encoder = modelling.fit_encoder(
        model_input(spark, data_dir).select(*CATEGORICAL_INPUTS)
    )
    return referrals.count_unseen_categories(
        inputs.read_referrals(spark, data_dir), encoder
    )


def referral_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric input for drift between the labelled courses and the referrals."""
    labelled = modelling.with_label(inputs.load_courses(spark, data_dir))
    return referrals.detect_numeric_drift(
        labelled, inputs.read_referrals(spark, data_dir)
    )


def sessions_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model of session count and score the train and test courses."""
    return models.train_linear_model(
        _materialize_courses(spark, data_dir), new_scratch_path(spark, "linear-model")
    )


def sessions_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression forest for session count and score the train and test courses."""
    return models.train_tree_model(
        _materialize_courses(spark, data_dir), new_scratch_path(spark, "tree-model")
    )


def standard_course_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for the probability that a course has the standard session count."""
    courses = inputs.load_courses(spark, data_dir, *TEXT_INPUTS)
    return models.train_standard_classifier(
        courses, new_scratch_path(spark, "classifier")
    )


def sessions_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine inputs of a session count model by feature importance on held-out courses."""
    return models.rank_inputs(
        _materialize_courses(spark, data_dir), new_scratch_path(spark, "importance")
    )


def sessions_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions per course, using course-level and patient-level folds."""
    return models.cross_validate(
        _materialize_courses(spark, data_dir),
        new_scratch_path(spark, "cross-validation"),
    )


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of categorical inputs to identify redundant features."""
    categorical_inputs = model_input(spark, data_dir).select(*CATEGORICAL_INPUTS)
    return cramers_v(write_scratch_table(categorical_inputs), CATEGORICAL_INPUTS)


def referral_session_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each referral's session count with a saved model trained on all labelled courses."""
    model_path = new_scratch_path(spark, "forecaster")
    models.train_forecaster(_materialize_courses(spark, data_dir), model_path)
    output_path = new_scratch_path(spark, "forecast")
    return models.forecast_referrals(
        inputs.read_referrals(spark, data_dir), model_path, output_path
    )


def _materialize_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_scratch_table(inputs.load_courses(spark, data_dir, *TEXT_INPUTS))


def _checkpoint_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = modelling.with_label(inputs.load_courses(spark, data_dir))
    return checkpoint(labelled.select(*COURSE_KEY, "label"))


def _fit_and_save(training: DataFrame) -> str:
    encoder_path = new_scratch_path(training.sparkSession, "preparation")
    features.publish_encoder(modelling.fit_encoder(training), encoder_path)
    return encoder_path
