"""Test that copied or paraphrased benchmark items are detected and clean texts are not flagged."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fitsync.llm.decontamination import (
    LeakThresholds,
    lcs_length,
    drop_leaks,
    find_leaks,
    find_matches,
    flag_leaks,
)
from fitsync.llm.latent import PASSAGE_WORDS, Terms, fit_latent_space
from tests.llm.brute_force import longest_common_subsequence
from tests.llm.corpora import EDGE_CASE_ROWS, Prose, documents, table

ITEM_SCHEMA = "item_id long, text string"
TEXT_GENERATOR = Prose(3)
ITEMS = [TEXT_GENERATOR.text(size) for size in [15, 20, 30, 45, 60, 200] * 5]


def embed_in_random_text(text: str) -> str:
    return f"{TEXT_GENERATOR.text(TEXT_GENERATOR.dice.randrange(150))} {text} {TEXT_GENERATOR.text(TEXT_GENERATOR.dice.randrange(150))}"


COPIES = [embed_in_random_text(item.upper().replace(" ", ", “", 3)) for item in ITEMS]
REWORDED = [
    embed_in_random_text(TEXT_GENERATOR.edited(item, len(item.split()) // 4))
    for item in ITEMS * 3
]
TEXTS = [*COPIES, *REWORDED, *[TEXT_GENERATOR.text(400) for _ in range(300)]]


@pytest.fixture(scope="module")
def space(spark):
    return fit_latent_space(documents(spark, TEXTS))


def collect_leak_pairs(leaks_df) -> set:
    return {(row.key.doc_id, row.item_id) for row in leaks_df.collect()}


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_reference(first, second):
    assert lcs_length(first, second) == longest_common_subsequence(first, second)


def test_basis_is_orthonormal_and_near_optimal(spark):
    space = fit_latent_space(documents(spark, TEXTS), rank=16, power_iterations=2)
    matrix = space.tf_idf(Terms(pa.array(TEXTS)).blocks(PASSAGE_WORDS)[0])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    optimal_energy = np.sum(np.linalg.eigvalsh(matrix.T @ matrix)[-16:])
    assert np.allclose(space.basis.T @ space.basis, np.eye(16), atol=1e-4)
    assert np.sum((matrix @ space.basis) ** 2) > 0.9 * optimal_energy


def test_retrieval_recall_is_close_to_exhaustive_search(spark, space):
    docs_df = documents(spark, TEXTS)
    benchmark_df = table(spark, list(enumerate(ITEMS)), ITEM_SCHEMA)
    expected = {
        (doc_id, doc_id % len(ITEMS)) for doc_id in range(len(COPIES) + len(REWORDED))
    }
    exhaustive = collect_leak_pairs(
        find_leaks(docs_df, benchmark_df, LeakThresholds(cosine=-9), space)
    )
    retrieved = collect_leak_pairs(
        find_leaks(docs_df, benchmark_df, space=space, block_bytes=6000)
    )
    assert (
        {(doc_id, doc_id) for doc_id in range(len(COPIES))}
        <= retrieved
        <= exhaustive
        <= expected
    )
    assert len(retrieved) >= 0.95 * len(expected)


def test_detects_partial_item_and_item_between_repeated_words(spark, space):
    excerpt = " ".join(ITEMS[5].split()[40:110])
    benchmark_df = table(spark, list(enumerate(ITEMS)), ITEM_SCHEMA)
    texts = [embed_in_random_text(excerpt), f"{'spam ' * 99}{ITEMS[0]}{' eggs' * 99}"]
    assert collect_leak_pairs(
        find_leaks(documents(spark, texts), benchmark_df, space=space)
    ) == {(0, 5), (1, 0)}


def test_detects_every_quote_of_at_least_13_words(spark, space):
    generator, texts, expected = Prose(21), [], set()
    items = [generator.text(size) for size in (48, 60, 200, 700)]
    for length in [*range(12, 26)] * 2:
        for item_id, words in enumerate(map(str.split, items)):
            start = generator.dice.randrange(len(words) - length + 1)
            prefix, suffix = (
                generator.text(generator.dice.randrange(150)) for _ in range(2)
            )
            expected |= {(len(texts), item_id)} if length >= 13 else set()
            texts.append(
                f"{prefix} quote {' '.join(words[start : start + length])} end {suffix}"
            )
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, list(enumerate(items)), ITEM_SCHEMA)
    exhaustive = collect_leak_pairs(
        find_leaks(docs_df, benchmark_df, LeakThresholds(cosine=-9), space)
    )
    assert (
        collect_leak_pairs(find_leaks(docs_df, benchmark_df, space=space))
        == exhaustive
        == expected
    )


def test_quote_matches_all_containing_items_but_does_not_span_documents(spark, space):
    generator = Prose(22)
    head, tail = generator.text(6), generator.text(7)
    items = [(item_id, f"{generator.text(40)} {head} {tail}") for item_id in range(30)]
    texts = [
        f"{generator.text(60)} {head}",
        f"{tail} {generator.text(60)}",
        f"{head} {tail} {ITEMS[5]}",
    ]
    docs_df = documents(spark, texts, partitions=1).sortWithinPartitions("doc_id")
    leaks_df = find_leaks(docs_df, table(spark, items, ITEM_SCHEMA), space=space)
    assert collect_leak_pairs(leaks_df) == {(2, item_id) for item_id, _ in items}


def test_low_coverage_match_requires_answer(spark, space):
    question = " ".join(f"clue{i}" for i in range(30))
    reworded = question.replace("clue1", "hint1")
    texts = [
        f"{reworded} Forty-two!",
        f"{reworded} Nobody knows.",
        question,
        "forty two",
    ]
    benchmark_df = table(
        spark, [(7, question, "forty two")], f"{ITEM_SCHEMA}, answer string"
    )
    leaks = find_leaks(documents(spark, texts), benchmark_df, space=space).collect()
    actual = {
        row.key.doc_id: (round(row.coverage, 2), row.answer_found) for row in leaks
    }
    assert actual == {0: (0.63, True), 2: (1.0, False)}


def test_short_item_of_rare_words_matches_verbatim_in_any_document(spark, space):
    question = "Who painted the harbour gate?"
    reordered = "The harbour gate, who painted?"
    texts = [
        question.upper(),
        f"Quiz: {question} Nobody.",
        reordered,
        f"{question} {ITEMS[0]}",
    ]
    leaks_df = find_leaks(
        documents(spark, texts), table(spark, [(0, question)], ITEM_SCHEMA), space=space
    )
    assert collect_leak_pairs(leaks_df) == {(0, 0), (1, 0), (3, 0)}


def test_boilerplate_of_rare_words_is_reported_as_common_phrase_not_leak(spark, space):
    generator = Prose(31)
    boilerplate = "subscribe to our newsletter"
    question = "who painted the harbour gate"
    texts = (
        [f"{generator.text(60)} {boilerplate}" for _ in range(30)]
        + [f"{ITEMS[0]} {question}"] * 30
        + [boilerplate]
    )
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, [(0, boilerplate), (1, question)], ITEM_SCHEMA)
    expected = {*((doc_id, 1) for doc_id in range(30, 60)), (60, 0)}
    assert (
        collect_leak_pairs(find_leaks(docs_df, benchmark_df, space=space)) == expected
    )
    common_phrases_df = find_matches(docs_df, benchmark_df, space=space).filter(
        "common_phrase"
    )
    assert collect_leak_pairs(common_phrases_df) == {
        (doc_id, 0) for doc_id in range(30)
    }


def test_short_item_of_common_words_requires_nearby_answer(spark, space):
    first, second = (
        word for word, _ in Counter(" ".join(TEXTS).split()).most_common(2)
    )
    question = f"{first} {second}?"
    filler = "filler " * 200
    texts = [
        f"{filler}{question} Forty-two. {filler}",
        f"{filler}{question} {filler} Forty-two.",
    ]
    items = [(0, question, "forty two"), (1, question, None), (2, question, second)]
    benchmark_df = table(spark, items, f"{ITEM_SCHEMA}, answer string")
    assert collect_leak_pairs(
        find_leaks(documents(spark, texts), benchmark_df, space=space)
    ) == {(0, 0)}


def test_detects_item_without_spaces_inside_longer_clause(spark, space):
    # Synthetic Chinese question written for this test.
    question = "港口的大门是哪一位画家在春天画成的，他后来又搬到了哪座城市？"
    texts = [
        f"{ITEMS[5]} 老师问{part}请回答"
        for part in (question.replace("，", ", "), question[:14])
    ]
    leaks_df = find_leaks(
        documents(spark, texts), table(spark, [(0, question)], ITEM_SCHEMA), space=space
    )
    assert collect_leak_pairs(leaks_df) == {(0, 0)}


def test_detects_very_long_paraphrased_item(spark, space):
    generator = Prose(12)
    item = generator.text(30_000)
    docs_df = documents(spark, [generator.edited(item, 300), generator.text(400)])
    [leak] = find_leaks(
        docs_df, table(spark, [(0, item)], ITEM_SCHEMA), space=space
    ).collect()
    assert leak.key.doc_id == 0 and 0.99 <= leak.coverage < 1


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    text_ending_in_item = f"{TEXT_GENERATOR.text(100_000)} {ITEMS[0]}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, text_ending_in_item),
        (None, ITEMS[1]),
        *[(2, ITEMS[1])] * 2,
        (2, "clean"),
    ]
    docs_df = table(spark, rows).withColumns({"coverage": lit("x"), "key": lit("k")})
    items = [
        (0, ITEMS[0]),
        *[(1, ITEMS[1])] * 2,
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "?"),
    ]
    leaks_df = find_leaks(docs_df, table(spark, items, ITEM_SCHEMA))
    flagged = flag_leaks(docs_df, leaks_df).collect()
    assert len(flagged) == len(rows)
    contaminated = sorted(
        repr((row.doc_id, row.item_ids)) for row in flagged if row.contaminated
    )
    assert contaminated == [
        "(-4, [4])",
        "(1, [0])",
        "(2, [1])",
        "(2, [1])",
        "(None, [1])",
    ]
    assert {
        (row.coverage, *row.item_ids) for row in flagged if not row.contaminated
    } == {(0,)}
    assert drop_leaks(docs_df, leaks_df).count() == len(rows) - 5


def test_empty_inputs_return_no_leaks(spark, space):
    benchmark_df = table(spark, list(enumerate(ITEMS)), ITEM_SCHEMA)
    assert find_leaks(documents(spark, []), benchmark_df).isEmpty()
    assert find_leaks(
        documents(spark, COPIES), benchmark_df.limit(0), space=space
    ).isEmpty()


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_item_id_with_multiple_variants_is_reported_once_with_best_match(
    spark, block_bytes
):
    generator = Prose(11)
    item = generator.text(30)
    variants = [
        *(generator.edited(item, num_edits) for num_edits in (1, 2, 3, 4)),
        item,
    ]
    benchmark_df = table(spark, [(0, text) for text in variants], ITEM_SCHEMA)
    docs_df = documents(spark, [item, *(generator.text(100) for _ in range(20))])
    leaks = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    assert [(leak.key.doc_id, leak.item_id, leak.coverage) for leak in leaks] == [
        (0, 0, 1.0)
    ]
