"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from fitsync.sources.stored_table import StoredTable
from fitsync.sql_checks import load_check_sql
from fitsync.streaming.exports import stream_row_versions
from fitsync.streaming.run_log import stream_retry_queue, stream_sync_health
from fitsync.streaming.visits import (
    IDS_PER_PARTITION,
    stream_latest_visit,
    stream_visit_tests,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_file,
    assert_same_rows,
    collect_sorted_column,
    run_sql,
    inject_failure_after,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (stream_latest_visit, ["examinations"]),
        (stream_visit_tests, ["examinations", "examination_details"]),
        (stream_sync_health, ["sync_runs"]),
        (stream_retry_queue, ["sync_runs"]),
        (stream_row_versions, ["stored_rows"]),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, tmp_path, monkeypatch, job, streamed
):
    tables = generate_edge_case_tables()
    for name in streamed:
        random.Random(name).shuffle(tables[name])
    initial_batch = {name: tables[name][::3] for name in streamed}
    location = write_tables(tmp_path / "in", **tables | initial_batch)
    output = str(tmp_path / "out")
    job(spark, location, output)

    for name in streamed:
        append_file(location, name, tables[name][1::3])
        append_file(location, name, tables[name][2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, StoredTable, "upsert")
        job(spark, location, output, batch_bytes=1)

    result_df = job(spark, location, output, batch_bytes=1)
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]"))) == 3
    assert_same_rows(
        result_df.toArrow(), run_sql(location, load_check_sql(job.__name__))
    )


def test_micro_batch_prunes_partitions_and_cleans_up_temp_dirs(spark, tmp_path):
    other_partition_id = 5 * IDS_PER_PARTITION
    location = write_tables(
        tmp_path / "in",
        offices=[{"id": 1}],
        patients=[{"id": id_} for id_ in (1, other_partition_id)],
        assumptions=[{"id": id_, "patient_id": id_} for id_ in (1, other_partition_id)],
        examinations=[
            {"id": id_, "assumption_id": id_} for id_ in (1, other_partition_id)
        ],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    stream_latest_visit(spark, location, str(tmp_path / "out"))
    [other_partition_file] = tmp_path.glob("out/table/*/key_range=5/*.parquet")
    original_bytes = other_partition_file.read_bytes()
    other_partition_file.write_text("corrupted on purpose, made up for the test")
    append_file(location, "examinations", [{"id": 2}])
    stream_latest_visit(spark, location, str(tmp_path / "out"))
    other_partition_file.write_bytes(original_bytes)
    result_df = stream_latest_visit(spark, location, str(tmp_path / "out"))
    assert collect_sorted_column(result_df, "examination_id") == [2, other_partition_id]
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_small_micro_batch_writes_only_changed_rows(spark, tmp_path, monkeypatch):
    location = write_tables(
        tmp_path / "in",
        offices=[{"id": 1}],
        patients=[{"id": id_} for id_ in range(50)],
        assumptions=[{"id": id_, "patient_id": id_} for id_ in range(50)],
        examinations=[{"id": id_, "assumption_id": id_} for id_ in range(50)],
    )
    stream_latest_visit(spark, location, str(tmp_path / "out"))
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    append_file(location, "examinations", [{"id": 99}])
    stream_latest_visit(spark, location, str(tmp_path / "out"))
    assert written_row_counts == [1, 1]
    assert list(tmp_path.glob("out/table/*-changes-*/key_range=0"))


def test_stream_discovers_partition_columns(spark, awkward, tmp_path):
    df = spark.read.parquet(f"{awkward}/stored_rows.parquet")
    df.write.partitionBy("kind", "version").parquet(
        str(tmp_path / "stored_rows.parquet")
    )
    versions_df = stream_row_versions(spark, str(tmp_path))
    assert_same_rows(
        versions_df.toArrow(), run_sql(awkward, load_check_sql("stream_row_versions"))
    )
