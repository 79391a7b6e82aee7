"""Test that multi-stage shuffles limit the blocks per task without changing results."""

from collections import Counter

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from fitsync.llm.blocks import MAX_BLOCKS_SETTING
from fitsync.llm.bundles import pack_bundles, with_corpus_counts
from fitsync.llm.language_model import score_texts, train_ngram_model
from fitsync.llm.storage import stored
from fitsync.llm.words import WordSpans
from tests.llm.corpora import Prose, collect_sorted_by_id, documents
from tests.support import session_settings

TEXT_GENERATOR = Prose(17)
TEXTS = [f"everywhere {TEXT_GENERATOR.text(12)}" for _ in range(400)]


@pytest.mark.parametrize(
    "max_blocks, hops, most", [(1000, 1, 400), (20, 2, 40), (8, 3, 20)]
)
def test_hot_key_in_every_bundle_keeps_group_sizes_bounded(
    spark, monkeypatch, max_blocks, hops, most
):
    max_size_dfs = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(grouped, *args):
        max_size_dfs.append(grouped.count().agg(F.max("count")))
        return original_apply(grouped, *args)

    def build_count_columns(_, rows, __, counts) -> dict:
        return {"doc_id": rows["doc_id"], "counts": [counts.tolist()]}

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    bundles_df = stored(pack_bundles(documents(spark, TEXTS), bundle_bytes=1))
    with session_settings(spark, {MAX_BLOCKS_SETTING: str(max_blocks)}):
        counts_df = with_corpus_counts(
            bundles_df,
            lambda rows: (WordSpans.of(rows["text"]).hashes(), None),
            build_count_columns,
            "doc_id long, counts array<long>",
        )
    word_counts = Counter(" ".join(TEXTS).split())
    expected = [[word_counts[word] for word in text.split()] for text in TEXTS]
    assert [row.counts for row in collect_sorted_by_id(counts_df)] == expected
    assert (
        len(max_size_dfs) == hops
        and most / 3 < max(df.first()[0] for df in max_size_dfs) <= most
    )


def test_multi_stage_training_and_lookup_give_same_scores(spark):
    docs_df = documents(spark, [*TEXTS, "again " * 1000], partitions=8)
    expected = collect_sorted_by_id(score_texts(docs_df, train_ngram_model(docs_df)))
    with session_settings(spark, {MAX_BLOCKS_SETTING: "4"}):
        assert (
            collect_sorted_by_id(
                score_texts(docs_df, train_ngram_model(docs_df), broadcast_entries=30)
            )
            == expected
        )
