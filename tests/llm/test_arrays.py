"""Test the vectorised helpers against plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitsync.llm.arrays import merge_spans, is_duplicated, count_by_key
from fitsync.llm.batches import slice_by_bytes
from fitsync.llm.sampling import SampleLimit, build_sampling_keys
from fitsync.llm.storage import workspace
from fitsync.llm.words import WordSpans
from fitsync.sources import folders
from tests.llm.brute_force import split_words
from tests.llm.corpora import documents

fast_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("abAZ[é\x00 \t\n\x0b\x0c\r\x1c\xa0", max_size=40), max_size=6
)


@fast_settings
@given(TEXTS, st.booleans())
def test_word_hashes_match_iff_words_match(texts, lower):
    words = WordSpans.of(pa.array(["cut off", *texts], pa.string())[1:], lower)
    expected = [split_words(text, lower) for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    all_words = [word for text_words in expected for word in text_words]
    hashes = words.hashes().tolist()
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == all_words
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_byte_order():
    words = ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    words += ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(WordSpans.of(pa.array(words)).hashes().tolist())) == len(words)


@fast_settings
@given(st.lists(st.integers(0, 9)))
def test_key_counts_and_duplicate_flags_match_counter(values):
    keys = np.array(values, np.int64)
    counts = Counter(values)
    assert list(zip(*count_by_key(keys))) == sorted(counts.items())
    assert list(zip(*count_by_key(keys, keys))) == sorted(
        (key, key * n) for key, n in counts.items()
    )
    assert is_duplicated(keys).tolist() == [counts[value] > 1 for value in values]


def test_merges_adjacent_and_overlapping_spans():
    starts, ends = merge_spans(np.array([9, 0, 3, 1]), np.array([12, 3, 5, 2]))
    assert list(zip(starts, ends)) == [(0, 5), (9, 12)]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaa", None, "bb", "c" * 50, "d", ""])
    assert slice_by_bytes(texts, 4) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]
    assert slice_by_bytes(texts[:0]) == []


def test_sample_respects_both_limits_regardless_of_partitioning(spark):
    def collect_sample(limit, partitions):
        docs_df = documents(spark, ["x" * 10] * 200 + ["y" * 5000], partitions)
        return sorted(
            limit.take(docs_df, build_sampling_keys(docs_df))
            .select("key.doc_id", "text")
            .collect()
        )

    assert len(collect_sample(SampleLimit(20, 10_000), 1)) == 20
    assert len(collect_sample(SampleLimit(500, 125), 1)) == 12
    assert collect_sample(SampleLimit(20, 10_000), 1) == collect_sample(
        SampleLimit(20, 10_000), 5
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    original_conf = dict(spark.conf.getAll)
    with workspace(spark) as materialize:
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not folders.exists(spark, file)
    assert dict(spark.conf.getAll) == original_conf
