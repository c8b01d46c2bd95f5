import shutil
from pathlib import Path

import pytest
from rehabtally.sources.tables import publish_table, read_published, write_table
from rehabtally.sources.versions import get_current_version, new_version


def test_rerun_replaces_output_and_preserves_other_files(spark, output):
    publish_table(spark.range(2), output, "numbers")
    first_version_dir = Path(get_current_version(spark, output))
    (Path(output) / "notes.txt").write_text("keep")
    publish_table(spark.range(3), output, "numbers")
    assert read_published(spark, output, "numbers").count() == 3
    assert first_version_dir.exists() and (Path(output) / "notes.txt").exists()


def test_failed_run_cleans_up_partial_output(spark, output):
    with pytest.raises(KeyboardInterrupt), new_version(spark, output) as version_dir:
        write_table(spark.range(2), version_dir, "numbers")
        raise KeyboardInterrupt
    assert list(Path(output).iterdir()) == []
    with pytest.raises(FileNotFoundError):
        get_current_version(spark, output)


def test_uncommitted_version_is_never_read(spark, output):
    publish_table(spark.range(2), output, "numbers")
    write_table(spark.range(9), f"{output}/v00000002-abc123", "numbers")
    assert read_published(spark, output, "numbers").count() == 2
    publish_table(spark.range(3), output, "numbers")
    assert read_published(spark, output, "numbers").count() == 3
