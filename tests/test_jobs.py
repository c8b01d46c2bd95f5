"""End-to-end tests that run the batch jobs through their public entry points."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rehabtally.cli import main
from rehabtally.jobs import features
from rehabtally.jobs.report import report_on_records
from rehabtally.queries.reports import workbooks_to_features, workbooks_to_report
from rehabtally.queries.sql import list_query_names
from rehabtally.schema import VISIT_SCHEMA
from rehabtally.sources.tables import read_published, read_table
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_tuples,
    write_parquet,
)


@pytest.fixture
def inbox(tmp_path):
    """Write the edge-case workbooks to a directory and return its path."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for upload in odd_tables.make_workbooks():
        (inbox_dir / f"{upload['workbook_id']}.xlsx").write_bytes(upload["content"])
    return str(inbox_dir)


@pytest.fixture
def loaded_dir(tmp_path):
    """Create a data directory whose visits table holds the edge-case workbooks' source records."""
    records = [
        record for seed in (4, 5, 6, 4) for record in odd_tables.records(60, seed)
    ]
    rows = [
        {"row_id": row_id}
        | {name: value for name, value in record.items() if value != ""}
        for row_id, record in enumerate(records)
    ]
    write_parquet(tmp_path / "loaded" / "visits.parquet", VISIT_SCHEMA, rows)
    return str(tmp_path / "loaded")


def test_report_from_workbooks_matches_duckdb(
    spark, inbox, loaded_dir, odd_dir, output, capsys
):
    main(["report", inbox, output])
    version_dir = Path(capsys.readouterr().out.strip())
    findings_df = read_published(spark, output, "findings")
    is_files_section = col("section") == "files"
    file_counts = dict(
        collect_sorted_tuples(findings_df.filter(is_files_section), "item", "value")
    )
    assert file_counts == {"accepted": 4, "rejected": 3}
    assert_same_rows(
        findings_df.filter(~is_files_section),
        run_duckdb_query("exploration_report", loaded_dir),
    )
    assert_same_rows(workbooks_to_report(spark, odd_dir), findings_df)
    assert all(
        (version_dir / name).is_dir() for name in ("records", "quarantine", "episodes")
    )
    published_queries = [
        name for name in list_query_names() if (version_dir / name).is_dir()
    ]
    assert len(published_queries) == 27
    for name in published_queries:
        published_df = read_published(spark, output, name).drop("row_id")
        assert_same_rows(
            published_df,
            run_duckdb_query(name, loaded_dir).select(published_df.columns),
        )


def test_report_lists_all_input_schema_errors(spark, small_dir, output):
    invalid_df = (
        read_table(spark, small_dir, "visits").drop("sites").withColumn("age", lit("9"))
    )
    with pytest.raises(ValueError, match="age is string, not bigint; sites is missing"):
        report_on_records(invalid_df, output)
    assert not Path(output).exists()


def test_saved_encoder_fitted_without_optional_columns_encodes_referrals(
    spark, odd_dir, output, tmp_path
):
    records_df = read_table(spark, odd_dir, "visits").drop("age", "sites", "department")
    records_df.write.parquet(str(tmp_path / "records"))
    encoder_dir = str(tmp_path / "saved")
    main(["features", "--parquet", str(tmp_path / "records"), encoder_dir])
    main(["encode", f"{odd_dir}/referrals.parquet", output, "--using", encoder_dir])
    encoder = features.load_encoder(spark, encoder_dir)
    assert encoder.features == [
        "condition_count",
        "minutes",
        "treatment_label",
        "diagnoses",
        "allergies",
        "conditions",
    ]
    vector_sizes = [
        r.features.size
        for r in read_published(spark, output, "referral_features").collect()
    ]
    assert vector_sizes == [encoder.width] * len(odd_tables.make_referrals())


def test_ingest_and_audit_commands(spark, inbox, output):
    main(["ingest", inbox, output])
    assert read_published(spark, output, "records").count() == 240
    main(["audit", inbox, output])
    assert read_published(spark, output, "audit").filter("status = 'ok'").count() == 4
