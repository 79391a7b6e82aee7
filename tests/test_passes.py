"""Test that a sync avoids redundant scans and movement of full records. All data is synthetic."""

import pytest
from pyspark.sql.functions import udf

from fitsync.sources.csv_exports import write_exports
from fitsync.sources.tables import ParquetSource
from fitsync.streaming.intake import ExportIntake
from fitsync.sync import report
from fitsync.sync.delivery import list_completed_waves
from tests.support import append_file, collect_sorted_column, records
from tests.syncing import RecordingReceiver, person


def with_read_counter(df):
    """Return the same rows along with an accumulator that counts full-row reads."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: read_count.add(1) or text)
    return df.withColumn("prescriptions", counting_udf("prescriptions")), read_count


def test_batch_is_read_once_and_only_exports_with_duplicates_are_rewritten(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    intake = ExportIntake(spark, str(tmp_path / "intake"))

    def load_batch(declared_counts: dict[str, int], **ids_by_version: list[int]) -> int:
        rows = [
            {"version": version, "row_id": row_id}
            for version, ids in ids_by_version.items()
            for row_id in ids
        ]
        manifests = [
            {"version": version, "row_count": count}
            for version, count in declared_counts.items()
        ]
        append_file(input_dir, "stored_rows", rows)
        append_file(input_dir, "export_manifests", manifests)
        source = ParquetSource(spark, str(input_dir))
        stream_df, read_count = with_read_counter(source.stream("stored_rows"))
        intake.load(stream_df, source.manifests())
        return read_count.value

    assert load_batch({"v1": 2, "v2": 3}, v1=[1, 2], v2=[3, 3, 4]) == 5
    assert collect_sorted_column(intake.released_rows(), "row_id") == [1, 2]
    assert load_batch({}, v1=[2], v2=[4, 5]) == 3
    assert collect_sorted_column(intake.released_rows(), "row_id") == [1, 2, 3, 4, 5]
    assert collect_sorted_column(intake.exports(), "repeated_rows") == [1, 2]
    stored_dfs = [
        spark.read.parquet(str(path)) for path in tmp_path.glob("intake/arrivals/*")
    ]
    stored_ids = [
        collect_sorted_column(df.filter("row_id IS NOT NULL"), "row_id")
        for df in stored_dfs
    ]
    assert sorted(stored_ids) == [[1, 2, 3, 3, 4], [3, 4], [5]]


def test_only_large_exports_are_sampled_and_split_into_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fitsync.sources.csv_exports.task_count", lambda _: 4)
    small_export_rows = [
        person(code, company_id) for company_id in range(2, 12) for code in "CAB"
    ]
    large_export_rows = [person(f"{i:02d}") for i in range(30)]
    df, read_count = with_read_counter(
        records(spark, *small_export_rows, *large_export_rows)
    )
    write_exports(df, str(tmp_path / "out"))
    assert read_count.value == len(small_export_rows) + 2 * len(large_export_rows)
    assert len(list(tmp_path.glob("out/company_id=1/*"))) == 2
    for company_id in range(2, 12):
        [part_file] = tmp_path.glob(f"out/company_id={company_id}/*")
        assert [line[0] for line in part_file.read_text().splitlines()[1:]] == list(
            "ABC"
        )


@pytest.mark.parametrize(("companies", "sizes"), [(3, [3]), (11, [2, 3, 3, 3])])
def test_delivery_waves_are_balanced_and_contain_each_request_once(
    spark, extract, sync, tmp_path, companies, sizes
):
    codes = [f"C{i:02d}" for i in range(companies)]
    receiver = RecordingReceiver(tmp_path)
    df = extract(*map(person, codes, range(companies)))
    run = sync(df, receiver, connections=1, requests_per_task=3)
    wave_paths = sorted(list_completed_waves(spark, f"{run.folder.path}/deliveries"))
    assert [spark.read.parquet(path).count() for path in wave_paths] == sizes
    assert sorted(receiver.codes) == codes


def test_report_aggregates_rows_before_sorting(extract, sync, monkeypatch):
    fact_counts, original_facts = [], report._facts

    def facts_spy(*args):
        fact_counts.append((facts_df := original_facts(*args)).count())
        return facts_df

    monkeypatch.setattr(report, "_facts", facts_spy)
    run = sync(extract(*[person(f"C{i}") for i in range(100)]))
    assert fact_counts == [4]
    counts_df = run.report.select(
        "total_rows", "changed_rows", "sent_rows", "snapshot_rows"
    )
    assert counts_df.collect() == [(100, 100, 20, 20)]
