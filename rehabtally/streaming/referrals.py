"""Streaming feature encoding for newly referred courses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rehabtally.operators.encoding import FeatureEncoder
from rehabtally.plans.referrals import encode_referrals
from rehabtally.sources.versions import get_or_pin_version
from rehabtally.streaming.sinks import append_to_table


def start_encoding(
    referrals: DataFrame, encoder_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each referral's features, using the same plan as the batch job.

    The encoder version in ``encoder_dir`` is pinned on first start, so all feature vectors in the
    output table have the same layout even if the encoder is refitted.
    """
    spark = referrals.sparkSession
    version_dir = get_or_pin_version(
        spark, encoder_dir, f"{output_dir}/preparation.json"
    )
    encoder = FeatureEncoder.load(spark, f"{version_dir}/preparation")
    return append_to_table(encode_referrals(referrals, encoder), output_dir, interval)
