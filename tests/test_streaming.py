"""Test that streaming output matches batch output regardless of micro-batching and restarts."""

from pathlib import Path

import pytest
from rehabtally.jobs.features import publish_encoder
from rehabtally.plans.grains import clean_records
from rehabtally.plans.modelling import fit_encoder
from rehabtally.queries.reports import stream_workbook_ingest, workbook_ingest
from rehabtally.schema import FEED_SCHEMA, WORKBOOK_SCHEMA
from rehabtally.sources.tables import stream_table
from rehabtally.streaming import uploads
from rehabtally.streaming.referrals import start_encoding
from tests import odd_tables
from tests.support import assert_same_rows, collect_sorted_tuples, write_parquet


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Feed rows to a job in three micro-batches, with a restart that replays the second."""

    def run(start_query, schema=FEED_SCHEMA, rows=None):
        rows = rows or odd_tables.make_change_messages()
        input_dir = tmp_path / "inbox"

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                write_parquet(
                    input_dir / f"{batch_id}.parquet", schema, rows[batch_id::3]
                )
            start_query(
                stream_table(spark, str(input_dir), schema, maxFilesPerTrigger=1)
            ).awaitTermination()

        process_batches(0, 1)
        # Delete the commit log entry to simulate a crash just after the batch was written.
        for name in ("1", ".1.crc"):
            (Path(output) / "progress" / "commits" / name).unlink()
        process_batches(2)

    return run


def test_uploads_are_loaded_or_quarantined_exactly_once(
    spark, deliver, output, odd_dir
):
    workbooks = odd_tables.make_workbooks()
    deliver(
        lambda stream_df: uploads.start_loading(stream_df, output),
        WORKBOOK_SCHEMA,
        workbooks,
    )
    expected_df = clean_records(workbook_ingest(spark, odd_dir))
    assert_same_rows(uploads.read_cleaned_records(spark, output), expected_df)
    assert_same_rows(stream_workbook_ingest(spark, odd_dir), expected_df)
    assert collect_sorted_tuples(uploads.quarantine(spark, output), "workbook_id") == [
        (14,),
        (15,),
        (16,),
    ]
