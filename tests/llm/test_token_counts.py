"""Test token counts against encoding each full text with the reference tokenizer library."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fitsync.llm import token_counts
from fitsync.llm.encoders import load_encoder
from fitsync.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer edge cases: contractions, digits, whitespace variants and special tokens.
FRAGMENTS = [
    *"the ing we 'll 's ' 12 3 !! ... < | é é 😀 東京 ß".split(),
    *[" "] * 8,
    *["\n", "\n\n", "\t", "\r\n", "\xa0", "\x85", " ", "　", "\x1c", "\x00"],
    *["<|endoftext|>", "<|endof", "<|startoftext|>", "</s>"],
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(
                    texts
                ),
            )
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def generate_random_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def test_counts_with_word_cache_match_reference():
    texts = generate_random_texts(3000, 30)
    encoder = load_encoder(get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    for _ in range(2):
        assert encoder.count(pa.array(texts)).tolist() == reference_token_counts(
            BYTE_LEVEL_TOKENIZER, texts
        )


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    base_text = Prose().text(80)
    texts = [
        *generate_random_texts(150, 500),
        *(base_text[:size] for size in range(90, 350, 7)),
    ]
    counts_df = count_tokens(documents(spark, texts), get_tokenizer_path(name), 100, 40)
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df)
    ] == reference_token_counts(name, texts)


def test_retries_only_misaligned_texts_with_larger_overlap(spark, monkeypatch):
    attempts = []
    original_chunks = token_counts._chunks

    def chunks_spy(texts, stride, overlap):
        attempts.append((overlap, texts.count()))
        return original_chunks(texts, stride, overlap)

    monkeypatch.setattr(token_counts, "_chunks", chunks_spy)
    base_text = Prose().text(300)
    texts = [
        base_text,
        f"{base_text} {'ab' * 150} {base_text}",
        f"{base_text}{' ' * 3000}{base_text}",
    ]
    counts_df = count_tokens(
        documents(spark, texts), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 100, 40
    )
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df)
    ] == reference_token_counts(BYTE_LEVEL_TOKENIZER, texts)
    assert attempts == [(40, 3), (320, 2), (2560, 1)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, *[(None, Prose().text(40_000))] * 2]
    docs = table(spark, rows).withColumns({"n_tokens": lit("x"), "digest": lit("kept")})
    result = count_tokens(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER)).collect()
    texts = [row.text for row in result]
    assert len(result) == len(rows) and {row.digest for row in result} == {"kept"}
    assert [row.n_tokens for row in result] == reference_token_counts(
        BYTE_LEVEL_TOKENIZER, texts
    )
    assert [row.n_bytes for row in result] == [
        len((text or "").encode()) for text in texts
    ]
    assert (
        count_tokens(docs.limit(0), get_tokenizer_path(BYTE_LEVEL_TOKENIZER)).collect()
        == []
    )
