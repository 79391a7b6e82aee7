"""Test per-company partition directories on a mounted file system. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, expr, lit

from fitsync.sources import csv_exports, snapshot_documents
from fitsync.sources.mounted import write_lines
from fitsync.streaming.recurring import sync_exports_in_order
from tests.awkward import TEXTS
from tests.support import records, session_settings
from tests.syncing import accept_all, person

VERSIONS = ["2026-03-01T03:00:00.000Z", "../a b/%41=é*", "", None]


def read_all_files(root: Path) -> list[tuple[Path, bytes]]:
    """Return (directory, bytes) for each file in subdirectories of ``root``, even if hidden."""
    files = [file for file in root.glob("*/**/*") if file.is_file()]
    return sorted((file.parent.relative_to(root), file.read_bytes()) for file in files)


def exclude_checksum_files(files: list[tuple[Path, bytes]]) -> list[tuple[Path, bytes]]:
    return [
        (directory, data) for directory, data in files if not data.startswith(b"crc\0")
    ]


@pytest.fixture
def odd_rows(spark):
    rows = [
        {"company_id": i - 1, "version": VERSIONS[i % len(VERSIONS)]}
        | dict.fromkeys(["last_name", "prescriptions", "office_location"], text)
        for i, text in enumerate(TEXTS)
    ]
    return records(spark, *rows)


def test_export_is_single_file_identical_to_spark_writer_output(
    odd_rows, tmp_path, monkeypatch
):
    partition_cols = ["company_id", "version"]
    csv_exports.write_exports(odd_rows, f"file://{tmp_path}/a %7B b", partition_cols)
    monkeypatch.setattr(csv_exports, "is_mounted", lambda *_: False)
    csv_exports.write_exports(odd_rows, str(tmp_path / "spark"), partition_cols)
    assert len(read_all_files(tmp_path / "a %7B b")) == len(TEXTS)
    assert read_all_files(tmp_path / "a %7B b") == exclude_checksum_files(
        read_all_files(tmp_path / "spark")
    )


def test_part_file_spans_arrow_batches_and_leaves_no_temp_files(spark, tmp_path):
    lines_df = spark.range(6, numPartitions=1).select(
        expr("id DIV 3 AS key"), expr("string(id)")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_lines(
            lines_df.toDF("key", "line"), str(tmp_path / "out"), ".txt", header="id\n"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert read_all_files(tmp_path / "out") == [
        (Path("key=0"), b"id\n0\n1\n2\n"),
        (Path("key=1"), b"id\n3\n4\n5\n"),
    ]


def test_document_is_single_file_identical_to_spark_writer_output(
    odd_rows, tmp_path, monkeypatch
):
    snapshot_documents.write_documents(odd_rows, str(tmp_path / "mounted"))
    monkeypatch.setattr(snapshot_documents, "is_mounted", lambda *_: False)
    snapshot_documents.write_documents(odd_rows, str(tmp_path / "spark"))
    mounted_files = read_all_files(tmp_path / "mounted")
    assert mounted_files and mounted_files == exclude_checksum_files(
        read_all_files(tmp_path / "spark")
    )


def test_document_listing_does_not_launch_one_task_per_company(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_companies = 40 + 8 * sc.defaultParallelism
    for company_id in range(num_companies):
        (partition_dir := tmp_path / f"company_id={company_id}").mkdir()
        (partition_dir / "0.json").write_text('{"version": "v", "rows": [{}]}')
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        assert (
            snapshot_documents.read_documents(spark, str(tmp_path)).count()
            == num_companies
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = filter(
        None,
        [tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds],
    )
    assert max(stage.numTasks for stage in stages) < num_companies / 2


def test_empty_and_non_empty_exports_are_published_atomically(spark, tmp_path):
    df = records(spark, {"company_id": 0})
    expected_df = spark.range(4).toDF("company_id")
    # Inject a synthetic failure.
    failing_df = expected_df.filter(
        assert_true(col("company_id") < 3, "unreadable").isNull()
    )
    with pytest.raises(Exception, match="unreadable"):
        csv_exports.write_exports(df, str(tmp_path / "failed"), expected=failing_df)
    assert not (tmp_path / "failed").exists()

    csv_exports.write_exports(df, str(tmp_path / "out"), expected=expected_df)
    assert [data.count(b"\n") for _, data in read_all_files(tmp_path / "out")] == [
        2,
        1,
        1,
        1,
    ]


def test_writes_one_audit_file_per_incoming_export(spark, store):
    incoming_rows = (
        person("A", version="v1"),
        person("B", 2, version="v1"),
        person("C", version="v2"),
    )
    df = records(spark, *incoming_rows)
    exports_df = df.select("company_id", "version", lit(1).alias("released_rows"))
    sync_exports_in_order(exports_df, df, store, accept_all)
    files_by_run = [
        read_all_files(run_dir)
        for run_dir in sorted(Path(store.root, "exports").iterdir())
    ]
    assert [
        [(directory.name, data.splitlines()[1][:1]) for directory, data in files]
        for files in files_by_run
    ] == [
        [("company_id=1", b"A"), ("company_id=2", b"B")],
        [("company_id=1", b"C")],
    ]
