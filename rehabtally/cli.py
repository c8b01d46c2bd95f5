"""Command-line interface: ``python -m rehabtally <job> <input> <output>``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rehabtally.jobs import features, models, report
from rehabtally.jobs.extra_columns import collapse_workbooks
from rehabtally.jobs.ingest import ingest_workbooks
from rehabtally.jobs.store import RecordStore
from rehabtally.plans.grains import clean_records, to_courses
from rehabtally.plans.modelling import TEXT_INPUTS
from rehabtally.plans.uploads import audit_workbooks
from rehabtally.schema import FEED_SCHEMA, REFERRAL_SCHEMA, WORKBOOK_SCHEMA
from rehabtally.session import build_session
from rehabtally.sources.keyed_table import versions_in_use
from rehabtally.sources.tables import publish_table, write_scratch_table, stream_table
from rehabtally.sources.versions import (
    get_current_version,
    list_expired_versions,
    has_version,
)
from rehabtally.sources.workbook_folder import read_workbook_files
from rehabtally.streaming import feed, referrals, uploads

_TRAINERS = {
    "forecaster": models.train_forecaster,
    "linear": models.train_linear_model,
    "forest": models.train_tree_model,
    "classifier": models.train_standard_classifier,
    "importance": models.rank_inputs,
    "cross-validation": models.cross_validate,
}


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load spreadsheet files into one record table and quarantine the unusable ones."""
    ingest_workbooks(read_workbook_files(spark, args.input), args.output)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check each spreadsheet file for corruption, missing headers, bad cells and duplication."""
    publish_table(
        audit_workbooks(read_workbook_files(spark, args.input)), args.output, "audit"
    )


def _collapse(spark: SparkSession, args: Namespace) -> None:
    """Aggregate records into episodes and courses, keeping all extra columns added by clinics."""
    collapse_workbooks(read_workbook_files(spark, args.input), args.output)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the report on what drives treatment length."""
    if args.parquet:
        report.report_on_records(spark.read.parquet(args.input), args.output)
    else:
        report.report_on_workbooks(read_workbook_files(spark, args.input), args.output)


def _features(spark: SparkSession, args: Namespace) -> None:
    """Write train and test feature tables and save the fitted encoder."""
    if args.parquet:
        records = spark.read.parquet(args.input)
        features.publish_features_from_records(records, args.output, args.wide_vectors)
    else:
        workbooks = read_workbook_files(spark, args.input)
        features.publish_features_from_workbooks(
            workbooks, args.output, args.wide_vectors
        )


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Encode referrals with a saved feature encoder."""
    features.publish_referral_features(
        spark.read.parquet(args.input), args.using, args.output
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model of treatment length."""
    courses = to_courses(clean_records(spark.read.parquet(args.input)), TEXT_INPUTS)
    _TRAINERS[args.model](write_scratch_table(courses), args.output)


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Predict the length of referred courses with a saved forecaster."""
    models.forecast_referrals(spark.read.parquet(args.input), args.using, args.output)


def _store(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store of records and episodes that feed messages can be merged into."""
    store = RecordStore(spark, args.output)
    store.load(spark.read.parquet(args.input))
    store.track_episodes()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge feed messages into a store."""
    RecordStore(spark, args.output).apply(spark.read.parquet(args.input))


def _list_expired_versions(spark: SparkSession, args: Namespace) -> None:
    """List an output's version directories that are no longer in use and can be deleted."""
    active_versions = versions_in_use(spark, args.output)
    for version_dir in list_expired_versions(
        spark, args.output, args.keep, active_versions
    ):
        print(version_dir)


def _stream_merge(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Merge feed messages into a store as they arrive."""
    store = RecordStore(spark, args.output)
    return feed.start_episode_upkeep(
        _read_feed_stream(spark, args), store, args.interval
    )


def _stream_clean(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Clean each incoming message once and quarantine those that match no episode."""
    return feed.start_cleaning(
        _read_feed_stream(spark, args), args.output, args.interval
    )


def _stream_daily(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain message counts and mean treatment lengths per day and department."""
    return feed.start_daily_figures(
        _read_feed_stream(spark, args), args.output, args.interval
    )


def _stream_profile(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain summary statistics for the feed."""
    return feed.start_profile(
        _read_feed_stream(spark, args), args.output, args.interval
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise an alert for each message that reports an anomalous length for its treatment."""
    return feed.start_alerts(
        _read_feed_stream(spark, args), args.using, args.output, args.interval
    )


def _stream_encode(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Encode referrals with a saved feature encoder as they arrive."""
    referral_stream = stream_table(spark, args.input, REFERRAL_SCHEMA)
    return referrals.start_encoding(
        referral_stream, args.using, args.output, args.interval
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load and clean spreadsheet files as they are uploaded."""
    upload_stream = stream_table(spark, args.input, WORKBOOK_SCHEMA)
    return uploads.start_loading(upload_stream, args.output, args.interval)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(spark, args.input, FEED_SCHEMA)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rehabtally", description="Run a job on clinic records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, input_help: str, upstream_job: str = ""
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        job.add_argument("input", help=input_help)
        job.add_argument("output", help="folder of the job's results")
        if upstream_job:
            job.add_argument(
                "--using",
                required=True,
                help=f"output folder of the {upstream_job} job",
            )
        if name.startswith("stream-"):
            job.add_argument(
                "--interval", help='keep running, with a batch every "5 minutes", say'
            )
        return job

    files_help = "XLSX file, or folder of <workbook_id>.xlsx files"
    records_help, messages_help, referrals_help, uploads_help = (
        f"Parquet table of {kind}"
        for kind in ("records", "feed messages", "referrals", "uploads")
    )
    add_job("ingest", _ingest, files_help)
    add_job("audit", _audit, files_help)
    add_job("collapse", _collapse, files_help)
    features_job = add_job("features", _features, files_help)
    features_job.add_argument(
        "--wide-vectors", action="store_true", help="64-bit vector indices"
    )
    for job in (features_job, add_job("report", _report, files_help)):
        job.add_argument(
            "--parquet", action="store_true", help=f"the input is a {records_help}"
        )
    add_job("encode", _encode, referrals_help, upstream_job="features")
    add_job("train", _train, records_help).add_argument(
        "--model", choices=_TRAINERS, default="forecaster"
    )
    add_job("forecast", _forecast, referrals_help, upstream_job="train")
    add_job("store", _store, records_help)
    add_job("merge", _merge, messages_help)
    add_job("stream-merge", _stream_merge, messages_help)
    add_job("stream-clean", _stream_clean, messages_help)
    add_job("stream-daily", _stream_daily, messages_help)
    add_job("stream-profile", _stream_profile, messages_help)
    add_job("stream-alerts", _stream_alerts, messages_help, upstream_job="report")
    add_job("stream-encode", _stream_encode, referrals_help, upstream_job="features")
    add_job("stream-ingest", _stream_ingest, uploads_help)
    expired_job = subparsers.add_parser(
        "expired",
        help=_list_expired_versions.__doc__,
        description=_list_expired_versions.__doc__,
    )
    expired_job.set_defaults(run=_list_expired_versions)
    expired_job.add_argument("output", help="output folder of any job")
    expired_job.add_argument(
        "--keep", type=int, default=2, help="how many recent versions to spare"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job to completion and print its output directory."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if query := args.run(spark, args):
        query.awaitTermination()
    if args.run is not _list_expired_versions:
        is_versioned = has_version(spark, args.output) and not versions_in_use(
            spark, args.output
        )
        print(get_current_version(spark, args.output) if is_versioned else args.output)
