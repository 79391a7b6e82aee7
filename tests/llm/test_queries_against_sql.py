"""Tests that corpus queries fully expressible in SQL exactly match their reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitsync.llm import queries
from fitsync.sql_checks import load_check_sql
from tests.llm.corpora import EDGE_CASE_ROWS, Prose
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    queries.repeated_passages,
    queries.rule_verdicts,
    queries.similar_documents,
]


def generate_borderline_texts() -> list[str]:
    """Generate texts on both sides of each threshold. The corrupted texts are synthetic."""
    generator = Prose(21)
    near_duplicates = [generator.text(200)]
    for n_edits in (1, 3, 3, 4, 2, 5, 3):
        near_duplicates.append(generator.edited(near_duplicates[-1], n_edits))
    passages = [generator.text(200)[:size] for size in (399, 400, 401)]
    delimited_passages = [
        f"{delimiter}{passage}{delimiter}"
        for passage in passages
        for delimiter in "([é"
    ]
    corrupted_texts = [
        "\n".join(
            template.format(generator.text(8)) if i < n_corrupted else generator.text(8)
            for i in range(10)
        )
        for template in ("- {}", "{}…", "the same line", "{}\ufffd", "{} # #")
        for n_corrupted in (3, 4, 5, 9, 10)
    ]
    short_texts = [generator.text(size) for size in (2, 49, 50, 60)]
    return [
        *near_duplicates,
        *delimited_passages,
        *corrupted_texts,
        *short_texts,
        *map(str.upper, short_texts),
        f"Lorem ipsum {short_texts[3]}",
    ]


@pytest.fixture(scope="module", params=["sample", "borderline"])
def location(request, samples, tmp_path_factory):
    if request.param == "sample":
        return samples / "sf0.01"
    data_dir = tmp_path_factory.mktemp("borderline")
    doc_ids, texts = zip(*enumerate(generate_borderline_texts()), *EDGE_CASE_ROWS)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), data_dir / "documents.parquet"
    )
    return data_dir


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, location, query):
    with duckdb.connect() as conn:
        conn.read_parquet(str(location / "documents.parquet")).create_view("documents")
        expected = conn.sql(load_check_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, str(location)).toArrow(), expected)
