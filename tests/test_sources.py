"""Tests for source readers and writers: on-disk formats and rejection of invalid input."""

import json
import re
import uuid
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from fitsync.plans.extract.records import (
    build_extract,
    company_extract,
    latest_record_extract,
)
from fitsync.plans.extract.staging import company_source_load, source_table_load
from fitsync.plans.visits.labels import visit_enrichment
from fitsync.session import materialize, get_shared_dir
from fitsync.settings import SettingsError
from fitsync.sources import tables
from fitsync.sources.csv_exports import (
    csv_record,
    build_export_path,
    read_exports,
    write_exports,
)
from fitsync.sources.schemas import DATABASE_TABLES, ID, RECORD_FIELDS, TEXT, schema
from fitsync.sources.snapshot_documents import read_documents, write_documents
from fitsync.sources.stored_table import StoredTable
from fitsync.sources.tables import (
    MissingColumnsError,
    StaleLoadError,
    ParquetSource,
    StagedSource,
    open_source,
)
from tests.awkward import TEXTS
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    collect_sorted_column,
    records,
    write_tables,
)

HEADER = ",".join(RECORD_FIELDS) + "\n"


def read_export_text(export_dir: Path) -> str:
    """Return the concatenated text of an export's CSV part files, without their headers."""
    parts = [part.read_bytes().decode() for part in sorted(export_dir.glob("*.csv"))]
    assert parts and all(part.startswith(HEADER) for part in parts)
    return "".join(part.removeprefix(HEADER) for part in parts)


def write_text_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_csv_fields_are_quoted_only_when_required(spark, tmp_path):
    row = {
        "last_name": "#Uno ",
        "first_name": "",
        "mansione": 'a, "b"\nc',
        "tipologia": "\\",
        "result": "x\ry",
        "last_visit_date": datetime(2025, 3, 9, 2, 30),
        "expiration_date": date(2026, 1, 2),
    }
    write_exports(records(spark, row), str(tmp_path / "out"))
    assert read_export_text(tmp_path / "out" / "company_id=1") == (
        '#Uno ,,,"a, ""b""\nc",\\,,,,"x\ry",,2025-03-09T02:30:00.000Z,2026-01-02T00:00:00.000Z'
        ",,,,,,,,\n"
    )


@pytest.mark.parametrize("per", [["company_id"], ["company_id", "version"]])
def test_export_is_sorted_by_surname_across_part_files(spark, tmp_path, per):
    surnames = [None, " z", "à", "A ", "a", "B", *[f"c{i:02d}" for i in range(40)]]
    sorted_rows = [
        {"row_id": i, "last_name": surname, "prescriptions": TEXTS[i % len(TEXTS)]}
        for i, surname in enumerate(surnames)
    ]
    unsorted_df = records(
        spark, *reversed(sorted_rows), {"row_id": 99, "company_id": 2}
    )
    write_exports(unsorted_df, str(tmp_path / "out"), per)
    expected_lines = records(spark, *sorted_rows).select(csv_record()).collect()
    export_dir = next((tmp_path / "out" / "company_id=1").rglob("*.csv")).parent
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert read_export_text(export_dir) == "".join(
        f"{line[0]}\n" for line in expected_lines
    )


@pytest.mark.parametrize("rows", [[], [{"company_id": 2}]])
def test_expected_company_without_rows_gets_header_only_export(spark, tmp_path, rows):
    companies_df = records(spark, {"company_id": 1}, {"company_id": 2}).select(
        "company_id"
    )
    write_exports(records(spark, *rows), str(tmp_path / "out"), expected=companies_df)
    assert read_export_text(tmp_path / "out" / "company_id=1") == ""
    assert read_exports(spark, str(tmp_path / "out")).count() == len(rows)


def test_export_does_not_overwrite_existing_export(spark, tmp_path):
    export_dir = build_export_path(str(tmp_path), datetime(2026, 3, 1, 3), "../up")
    assert Path(export_dir).parent == tmp_path / "exports"
    write_exports(records(spark, {"last_name": "First"}), export_dir)
    with pytest.raises(Exception, match="already exists"):
        write_exports(records(spark, {"last_name": "Second"}), export_dir)
    assert collect_sorted_column(read_exports(spark, export_dir), "last_name") == [
        "First"
    ]


# Synthetic CSV files, intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        HEADER.replace("last_name,first_name", "first_name,last_name")
        + "," * 19
        + "\n",
        HEADER + "too,short\n",
        HEADER + "," * 20 + "long\n",
        HEADER + ",,,,,twelve" + "," * 14 + "\n",
        HEADER + '"a"b' + "," * 19 + "\n",
    ],
    ids=["header", "short", "long", "number", "quote"],
)
@pytest.mark.parametrize("columns", ["*", "last_name"])
def test_malformed_export_raises_regardless_of_selected_columns(
    spark, tmp_path, text, columns
):
    write_text_file(tmp_path / "company_id=1" / "export.csv", text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_exports(spark, str(tmp_path)).select(columns).collect()


def test_large_snapshot_is_split_into_valid_json_documents(spark, tmp_path):
    rows = [
        {"prescriptions": text, "expiration_date": date(2026, 1, 2)}
        for text in TEXTS * 3
    ]
    snapshot_df = records(spark, *rows).drop("kind")
    write_documents(snapshot_df, str(tmp_path / "out"), rows_per_document=10)

    documents = [
        json.loads(path.read_bytes()) for path in (tmp_path / "out").rglob("*.json")
    ]
    assert len(documents) == 6
    assert {(tuple(document), document["version"]) for document in documents} == {
        (("version", "rows"), "v1")
    }
    assert list(documents[0]["rows"][0]) == [*RECORD_FIELDS, "_hash"]
    assert documents[0]["rows"][0]["expiration_date"] == "2026-01-02T00:00:00.000Z"
    loaded_df = read_documents(spark, str(tmp_path / "out"))
    assert_same_rows(loaded_df.toArrow(), snapshot_df.toArrow())


def test_missing_or_empty_documents_return_no_rows(spark, tmp_path):
    assert read_documents(spark, str(tmp_path / "absent")).isEmpty()
    for i, rows_json in enumerate(["", ', "rows": null', ',\n"rows": []']):
        write_text_file(
            tmp_path / "company_id=1/snapshot=v" / f"{i}.json",
            f'{{"version": "v"{rows_json}}}',
        )
    assert read_documents(spark, str(tmp_path)).collect() == []


# Synthetic JSON documents, intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        *["", " \n", "<html>", "null", "[]", '{"rows": 3}', '{"rows": [{"_hash": "a"'],
        *[
            '{"rows": []}' + suffix
            for suffix in ("garbage{", '{"rows": []}', '\n{"rows": []}', ",1")
        ],
        '{"rows": [{"expiration_date": "x"}]}',
    ],
)
def test_malformed_document_raises(spark, tmp_path, text):
    write_text_file(tmp_path / "company_id=1/snapshot=v/0.json", text)
    write_text_file(
        tmp_path / "company_id=2/snapshot=v/0.json", '{"version": "v", "rows": [{}]}'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_documents(spark, str(tmp_path)).collect()


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(
            spark, str(tmp_path), schema(key=ID, value=TEXT), ["key"], max_changes=3
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda values: spark.createDataFrame(
            list(values.items()), "key long, value string"
        )

    def test_upserts_and_deletes_apply_before_and_after_compaction(
        self, table, rows, tmp_path
    ):
        expected = {}
        for change in [
            {1: "a", 2: None},
            {1: "b", 2: "b"},
            {1: None},
            {1: "c"},
            {2: None, 3: "d"},
        ]:
            table.upsert(rows(change), delete=col("value").isNull())
            expected = {
                key: value for key, value in (expected | change).items() if value
            }
            assert sorted(map(tuple, table.read().collect())) == sorted(
                expected.items()
            )
        assert len(list(tmp_path.glob("*-full-*"))) == 2

    def test_append_inserts_only_new_keys(self, table, rows):
        table.append_new(rows({1: "a"}))
        table.append_new(rows({1: "again", 2: "b"}))
        assert collect_sorted_column(table.read(), "value") == ["a", "b"]

    def test_reads_are_snapshot_isolated_and_ignore_incomplete_writes(
        self, table, rows
    ):
        table.replace(rows({1: "a"}))
        original_df = table.read()
        with pytest.raises(Exception, match="lost"):
            table.replace(
                rows({1: "b"}).withColumn("value", raise_error("lost").cast("string"))
            )
        assert collect_sorted_column(table.read(), "value") == ["a"]
        table.replace(rows({2: "c"}))
        assert (
            collect_sorted_column(original_df, "value"),
            collect_sorted_column(table.read(), "value"),
        ) == (["a"], ["c"])


def test_reload_replaces_staged_tables(spark, awkward, tmp_path):
    staging_dir = str(tmp_path / "staged")
    with pytest.raises(FileNotFoundError):
        open_source(spark, f"staged:{staging_dir}").table("users")
    source_table_load(
        spark, write_tables(tmp_path / "first", users=[{"id": 999}]), staging_dir
    )
    source_table_load(spark, awkward, staging_dir)
    original = open_source(spark, awkward)
    staged = open_source(spark, f"staged:{staging_dir}")
    for name in DATABASE_TABLES:
        assert_same_rows(staged.table(name).toArrow(), original.table(name).toArrow())


def test_staging_load_is_atomic_across_tables(spark, tmp_path):
    def write_source(name: str, row_id: int) -> str:
        return write_tables(
            tmp_path / name, **dict.fromkeys(DATABASE_TABLES, [{"id": row_id}])
        )

    def collect_ids(source) -> set[int]:
        return {
            row.id for name in DATABASE_TABLES for row in source.table(name).collect()
        }

    staging_dir = str(tmp_path / "staged")
    source_table_load(spark, write_source("first", 1), staging_dir)
    reader = open_source(spark, f"staged:{staging_dir}")
    reader.table("patients")
    corrupt_dir = write_source("broken", 2)
    write_text_file(
        Path(corrupt_dir, "users.parquet/part-1.parquet"),
        "corrupted on purpose, made up for the test",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        source_table_load(spark, corrupt_dir, staging_dir)
    assert len(list(tmp_path.glob("staged/loads/*/patients/_SUCCESS"))) == 2
    assert collect_ids(open_source(spark, f"staged:{staging_dir}")) == {1}

    source_table_load(spark, write_source("third", 3), staging_dir)
    assert (
        collect_ids(reader),
        collect_ids(open_source(spark, f"staged:{staging_dir}")),
    ) == ({1}, {3})


def test_stale_load_does_not_replace_newer_load(spark, tmp_path, monkeypatch):
    older_source, newer_source = (
        ParquetSource(
            spark, write_tables(tmp_path / name, patients=[{"id": 1, "name": name}])
        )
        for name in ("earlier", "later")
    )
    staging_dir = str(tmp_path / "staged")
    original_select = older_source.select

    def select_with_concurrent_load(name: str, *args):
        if name == "patients":
            with pytest.raises(FileNotFoundError, match="No load"):
                StagedSource(spark, staging_dir).table("patients")
            StagedSource(spark, staging_dir).load(newer_source)
        return original_select(name, *args)

    monkeypatch.setattr(older_source, "select", select_with_concurrent_load)
    with pytest.raises(StaleLoadError):
        StagedSource(spark, staging_dir).load(older_source)
    assert StagedSource(spark, staging_dir).table("patients").first().name == "later"


def test_single_company_staging_rejects_extracts_for_other_companies(
    spark, empty, tmp_path
):
    StagedSource(spark, str(tmp_path)).load(ParquetSource(spark, empty), company_id=1)
    for company_id in (2, None):
        with pytest.raises(SettingsError, match="company 1 only"):
            build_extract(StagedSource(spark, str(tmp_path)), company_id)


def test_cutoff_ignores_inserts_and_soft_deletes_at_or_after_it(spark, tmp_path):
    cutoff = datetime(2025, 7, 1)
    timestamps = [None, datetime(2025, 6, 30, 23, 59, 59, 999_999), cutoff]
    details = [
        {"id": id_, "examination_id": visit_id}
        for id_, visit_id in enumerate([0, 1, 2, 99])
    ]
    location = write_tables(
        tmp_path / "in",
        examinations=[
            {"id": id_, "created_at": ts} for id_, ts in enumerate(timestamps)
        ],
        examination_details=[*details, {"id": 4, "created_at": cutoff}],
        users=[{"id": id_, "deleted_at": ts} for id_, ts in enumerate(timestamps)],
    )
    source_table_load(
        spark, location, str(tmp_path / "out"), cut="2025-07-01T02:00+02:00"
    )
    staged = open_source(spark, f"staged:{tmp_path / 'out'}")
    assert staged.cut == cutoff
    assert collect_sorted_column(staged.table("examinations"), "id") == [0, 1]
    assert collect_sorted_column(staged.table("examination_details"), "id") == [0, 1, 3]
    assert collect_sorted_column(staged.table("users"), "deleted_at") == [
        None,
        None,
        timestamps[1],
    ]


def test_missing_column_fails_load_before_any_write(spark, tmp_path):
    location = write_tables(tmp_path / "in")
    incomplete_table = build_arrow_table("users", [{"id": 1}]).drop_columns(
        "deleted_at"
    )
    pq.write_table(incomplete_table, tmp_path / "in/users.parquet/part-0.parquet")
    with pytest.raises(MissingColumnsError, match="users lacks columns: deleted_at"):
        source_table_load(spark, location, str(tmp_path / "staged"))
    assert not (tmp_path / "staged").exists()


def test_extract_fails_when_visits_lack_soft_delete_column(spark, tmp_path):
    location = write_tables(tmp_path)
    incomplete_table = build_arrow_table("examinations", [{"id": 1}]).drop_columns(
        "deleted_at"
    )
    pq.write_table(incomplete_table, tmp_path / "examinations.parquet/part-0.parquet")
    with pytest.raises(
        MissingColumnsError, match="examinations lacks columns: deleted_at"
    ):
        latest_record_extract(spark, location)


@pytest.fixture(scope="module")
def files(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def database(spark, files):
    """Return the JDBC URL of an in-memory Derby database with a separate companies table."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    table_dfs = {
        name: open_source(spark, files).table(name) for name in DATABASE_TABLES
    }
    table_dfs["companies"] = (
        table_dfs["offices"].selectExpr("company_id id", "business_name").distinct()
    )
    table_dfs["offices"] = table_dfs["offices"].drop("business_name")
    for name, df in table_dfs.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, name)
    return url


def test_jdbc_source_matches_parquet_source(spark, files, database):
    parquet_source = open_source(spark, files)
    jdbc_source = open_source(spark, database)
    for name in DATABASE_TABLES:
        assert jdbc_source.table(name).dtypes == parquet_source.table(name).dtypes
        assert_same_rows(
            jdbc_source.table(name).toArrow(), parquet_source.table(name).toArrow()
        )
    assert jdbc_source.table("examinations").rdd.getNumPartitions() == 16
    enriched = visit_enrichment(spark, database).toArrow()
    assert_same_rows(enriched, visit_enrichment(spark, files).toArrow())


def test_jdbc_source_queries_each_table_once_with_company_filter(
    spark, files, database, monkeypatch
):
    query_plans = []

    def materialize_spy(df):
        query_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    extract_df = company_extract(spark, database, 189)
    assert len(query_plans) == len(DATABASE_TABLES)
    for name, plan in zip(DATABASE_TABLES, query_plans):
        assert f"SELECT t.* FROM {name} t" in plan and "company_id = 189" in plan
    assert (
        len(set(re.findall(r"created_at \S+ {ts '(.+?)'}", "".join(query_plans)))) == 1
    )
    assert "JDBC" not in extract_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(extract_df.toArrow(), company_extract(spark, files, 189).toArrow())


@pytest.mark.parametrize("company", [None, 189])
def test_jdbc_source_pushes_down_cutoff_filter(spark, files, database, company):
    cutoff = datetime(2024, 7, 1, 0, 0, 0, 500)
    sources = open_source(spark, database), open_source(spark, files)
    for name in ("examinations", "examination_details", "patients"):
        jdbc_df, parquet_df = (
            source.select(name, company, cutoff) for source in sources
        )
        assert_same_rows(jdbc_df.toArrow(), parquet_df.toArrow())
        plan = jdbc_df._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter" not in plan and "Join " not in plan
        assert jdbc_df.rdd.getNumPartitions() == (1 if company else 16)


def test_staged_company_extract_matches_direct_extract(
    spark, files, database, tmp_path
):
    load_result_df = company_source_load(spark, database, str(tmp_path))
    assert_same_rows(
        load_result_df.toArrow(), company_source_load(spark, files).toArrow()
    )
    extract_df = company_extract(spark, f"staged:{tmp_path}")
    assert_same_rows(extract_df.toArrow(), company_extract(spark, files).toArrow())


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
