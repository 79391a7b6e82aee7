"""Tests for suffix sorting and repeated substring removal, validated against brute force."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitsync.llm.repeats import remove_repeated_substrings
from fitsync.llm.storage import workspace
from fitsync.llm.suffix_array import POSITION_BITS, SuffixSorter
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)


def test_sorts_suffixes_across_strings_and_spreads_ties_over_range_partitions(spark):
    rng = random.Random(1)
    strings = [
        rng.choices([1, 2, 2**50], [9, 1, 1], k=length % 27) for length in range(60)
    ]
    strings += [[1] * 26] * 20
    rows = [
        (bundle_id, np.array(symbols, np.int64).tobytes())
        for bundle_id, symbols in enumerate(strings)
    ]
    with workspace(spark) as store:
        sorter = SuffixSorter(store, sum(map(len, strings)), range_size=100)
        symbols_df = store(table(spark, rows, "bundle long, symbols binary"))
        ranked_rows = sorter.ranks(symbols_df, depth=27).collect()
    suffixes = sorted(
        (rank, strings[row.bundle][offset:])
        for row in ranked_rows
        for offset, rank in enumerate(np.frombuffer(row.ranks, np.int64).tolist())
    )
    assert len(suffixes) == sum(map(len, strings))
    for (rank, suffix), (next_rank, next_suffix) in pairwise(suffixes):
        assert suffix == next_suffix or (suffix < next_suffix and rank < next_rank)
    assert np.bincount([rank >> POSITION_BITS for rank, _ in suffixes]).max() < 200


def generate_edge_case_texts(min_length: int) -> list[str]:
    """Generate repeats just below, at and above min_length, in contexts where they could be missed."""
    generator = Prose(min_length)
    rng = generator.dice

    def random_string(size: int, alphabet: str = "abcdefghé€") -> str:
        return "".join(rng.choices(alphabet, k=size))

    texts = []
    for size in (
        min_length - 1,
        min_length,
        min_length + 1,
        min_length + min_length // 3,
        3 * min_length,
    ):
        passage = random_string(size, "ABCDEFGH")
        texts += [passage, random_string(5) + passage, passage + random_string(7)]
        texts += [
            random_string(min_length, "ab") + passage + random_string(min_length, "ab")
            for _ in range(25)
        ]
        texts += [passage[rng.randrange(size) :] + random_string(9) for _ in range(5)]
        intra_doc_repeat = random_string(size, "JKLMNOP")
        texts.append(f"{intra_doc_repeat}-{intra_doc_repeat}")
    for period in (1, 2, 3, 7, min_length // 16 + 1, min_length // 2, min_length - 1):
        for extra_length in (
            period - 1,
            period,
            2 * period,
            3 * period + 1,
            4 * min_length,
        ):
            pattern = "".join(chr(rng.randrange(1, 128)) for _ in range(period))
            periodic_run = (pattern * 5 * min_length)[: min_length + extra_length]
            texts += [
                random_string(rng.randrange(3))
                + periodic_run
                + random_string(rng.randrange(3))
            ]
            texts += [periodic_run[1 : min_length + 1]] * rng.randrange(2)
    base_text = generator.text(min_length)
    texts += [generator.edited(base_text, rng.randrange(1, 30)) for _ in range(20)]
    texts += [
        "\x00" * (min_length - 1),
        "\x00" * (min_length - 1),
        "\x00" * min_length,
        "z" * (min_length - 1),
    ]
    texts += [random_string(6 * min_length, "xy") for _ in range(5)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("length", "bundle_bytes", "range_size"),
    [(11, 300, 40), (64, 3000, 25), (400, 40_000, 60)],
)
def test_removed_spans_match_brute_force(spark, length, bundle_bytes, range_size):
    texts = generate_edge_case_texts(length)
    rows = collect_sorted_by_id(
        remove_repeated_substrings(
            documents(spark, texts), length, bundle_bytes, range_size
        )
    )
    actual = [(list(map(tuple, row.spans)), row.kept) for row in rows]
    assert actual == find_repeated_spans(texts, length)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    shared_text = Prose().text(100)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"é{shared_text}é"),
        (2, f"ũ{shared_text}ê"),
        *[(3, "x" + "ab" * 199 + "y")] * 2,
    ]
    docs = table(spark, rows).withColumns({"spans": lit(1), "bundle": col("text")})
    result_rows = remove_repeated_substrings(docs).collect()
    original_texts = [row.bundle for row in result_rows]
    assert sorted(
        map(repr, zip((row.doc_id for row in result_rows), original_texts))
    ) == sorted(map(repr, rows))
    assert [row.kept for row in result_rows] == [
        kept_bytes for _, kept_bytes in find_repeated_spans(original_texts, 400)
    ]
    assert [row.n_bytes for row in result_rows] == [
        len((text or "").encode()) for text in original_texts
    ]
    assert all(row.text == row.bundle for row in result_rows if not row.spans)
    modified_docs = {
        row.doc_id: (row.text, row.kept) for row in result_rows if row.spans
    }
    assert modified_docs == {
        -7: ("", b""),
        1: ("", b"\xc3\xa9"),
        2: ("", b"\xc5\xaa"),
        3: ("", b""),
    }


@pytest.mark.parametrize("texts", [[], [None, "", "nothing twice"]])
def test_input_without_repeats_is_unchanged(spark, texts):
    rows = collect_sorted_by_id(remove_repeated_substrings(documents(spark, texts)))
    assert [(row.text, row.spans) for row in rows] == [(text, []) for text in texts]
