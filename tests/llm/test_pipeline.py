"""End-to-end tests of the five pipeline stages, on a corpus seeded with a test case for each."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, Prose, table

TEXT_GENERATOR = Prose(7)
ORIGINAL = TEXT_GENERATOR.text(300)
PASSAGE = TEXT_GENERATOR.text(51)
ITEM = TEXT_GENERATOR.text(25)
CLEAN_DOCS = {doc_id: TEXT_GENERATOR.text(20 + 3 * doc_id) for doc_id in range(60)}
JUNK_DOCS = {
    doc_id: "!!! ".join(TEXT_GENERATOR.words(80)).upper() for doc_id in range(100, 130)
}
SEEDED_DOCS = {
    200: ORIGINAL,
    201: ORIGINAL,
    202: TEXT_GENERATOR.edited(ORIGINAL, 2),
    203: f"{CLEAN_DOCS[3][::-1]}<{PASSAGE}>",
    204: f"{TEXT_GENERATOR.text(90)}[{PASSAGE}]{TEXT_GENERATOR.text(90)}",
    205: PASSAGE,
    206: f"{TEXT_GENERATOR.text(70)} {TEXT_GENERATOR.edited(ITEM, 3)} {TEXT_GENERATOR.text(70)}",
}
EXTRA_COLUMNS = ("score", "key", "kept", "size", "others", "copy")


def write_corpus(spark, output_dir, rows: list) -> str:
    rows_with_source = [(*row, [None, "a", "b"][len(row[1] or "") % 3]) for row in rows]
    docs = table(spark, rows_with_source, "doc_id long, text string, source string")
    extra_columns = {name: lit(name) for name in EXTRA_COLUMNS}
    docs = docs.withColumns({"n_chars": length("text").cast("long"), **extra_columns})
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 120
    ]
    tables = {
        "documents": docs,
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def seen(spark, tmp_path_factory):
    """Return (dtypes, rows) snapshots of each stage's input, followed by the final output."""
    rows = [*(CLEAN_DOCS | JUNK_DOCS | SEEDED_DOCS).items(), *EDGE_CASE_ROWS]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    snapshots = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            snapshots.append((docs.dtypes, docs.collect()))
            return stage(spark, docs, sf_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, corpus_dir)
    return [*snapshots, (result_df.dtypes, result_df.collect())]


def get_dropped_rows(snapshots, stage_index: int) -> Counter:
    before, after = (
        Counter(row.doc_id for row in snapshots[i][1])
        for i in (stage_index, stage_index + 1)
    )
    return before - after


def test_stages_preserve_schema_and_last_stage_adds_copy_column(seen):
    assert [dtypes for dtypes, _ in seen] == [seen[0][0]] * 5 + [
        [*seen[0][0], ("copy_", "int")]
    ]
    assert all(row[name] == name for row in seen[-1][1] for name in EXTRA_COLUMNS)


def test_each_filter_drops_only_expected_rows(seen):
    assert [get_dropped_rows(seen, stage_index) for stage_index in range(4)] == [
        Counter(JUNK_DOCS.keys()),
        Counter([201, 202, -6]),
        Counter([205, -7]),
        Counter([206]),
    ]


def test_removes_only_the_repeated_passage(seen):
    rows_by_id = {row.doc_id: row for row in seen[4][1]}
    for doc_id, text in CLEAN_DOCS.items():
        assert rows_by_id[doc_id].text == text
    for doc_id in (203, 204):
        assert rows_by_id[doc_id].text == SEEDED_DOCS[doc_id].replace(PASSAGE, "")
        assert rows_by_id[doc_id].n_chars == len(rows_by_id[doc_id].text)


def test_mixing_increases_word_count_by_50_percent(seen):
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in seen[i][1]) for i in (4, 5)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert {row.copy_ for row in seen[5][1]} == {1, 2}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
