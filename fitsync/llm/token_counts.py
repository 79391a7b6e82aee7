"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    bool_and,
    col,
    lead,
    length,
    map_keys,
    octet_length,
    sha2,
    try_element_at,
    when,
)

from fitsync.llm.batches import (
    to_pyarrow_schema,
    temp_column_name,
    sanitized_text,
    with_text_metrics,
)
from fitsync.llm.encoders import load_encoder
from fitsync.llm.storage import stored

_OVERLAP_GROWTH_FACTOR = 8
_CHUNKS_PER_BATCH = 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 65_536, overlap: int = 256
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``. The token count matches encoding the full text in one call.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a sentencepiece ``.model``.
    No BOS or EOS token is added, and a null or empty text has zero tokens.

    A text longer than ``chunk_chars`` is split into chunks that extend ``overlap`` characters into
    their neighbours. Adjacent chunks are merged at a token boundary that is stable in both
    encodings (see ``encoders``). If an overlap has no such boundary, e.g. inside a very long word,
    the text is retried with a larger overlap, in the worst case until it is a single chunk.
    Duplicate large texts are encoded only once.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half of a chunk")
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_file))
    # The byte length check is cheap and short-circuits the character count for most texts.
    is_large = (col("n_bytes") > chunk_chars) & (length(sanitized_text()) > chunk_chars)
    docs = docs.drop("n_tokens").withColumn(
        "n_bytes", octet_length(sanitized_text()).cast("long")
    )

    digest = sha2(sanitized_text(), 256)
    attempt_dfs = []
    pending_df = docs.filter(is_large).select(digest.alias("digest"), sanitized_text())
    while True:
        chunks_df = _chunks(pending_df, max(chunk_chars, 2 * overlap), overlap)
        attempt_dfs.append(
            stored(_merge_chunk_counts(_tokenize_chunks(chunks_df, overlap, encoder)))
        )
        unaligned_df = attempt_dfs[-1].filter("NOT aligned")
        if unaligned_df.isEmpty():
            break
        pending_df = pending_df.join(unaligned_df, "digest", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR

    join_key = temp_column_name()
    counts_df = reduce(DataFrame.union, attempt_dfs).filter("aligned")
    counts_df = counts_df.select(col("digest").alias(join_key), "n_tokens")
    small_docs_df = with_text_metrics(
        docs.filter(~is_large),
        lambda texts: {"n_tokens": encoder.value.count(texts)},
        "n_tokens long",
        slice_bytes=4 * 1024**2,
    )
    large_docs_df = (
        docs.filter(is_large)
        .withColumn(join_key, digest)
        .join(counts_df, join_key)
        .drop(join_key)
    )
    return small_docs_df.unionByName(large_docs_df)


def _chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    schema = "digest string, start long, text string"
    arrow_schema = to_pyarrow_schema(schema)

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(
                batch["digest"].to_pylist(), batch["text"].to_pylist()
            ):
                offsets = range(0, len(text), stride)
                for batch_start in range(0, len(offsets), _CHUNKS_PER_BATCH):
                    batch_offsets = offsets[
                        batch_start : batch_start + _CHUNKS_PER_BATCH
                    ]
                    starts = [max(offset - overlap, 0) for offset in batch_offsets]
                    chunks = [
                        text[start : offset + stride + overlap]
                        for start, offset in zip(starts, batch_offsets)
                    ]
                    yield pa.record_batch(
                        [[digest] * len(batch_offsets), starts, chunks], arrow_schema
                    )

    # The deduplication shuffle also distributes each text's chunks across all tasks.
    return texts.mapInArrow(split_texts, schema).dropDuplicates(["digest", "start"])


def _tokenize_chunks(
    chunks_df: DataFrame, overlap: int, encoder: Broadcast
) -> DataFrame:
    """Count each chunk's tokens, in total and before each stable boundary in its two overlaps."""
    schema = "digest string, start long, tokens long, head map<long,long>, tail map<long,long>"
    arrow_schema = to_pyarrow_schema(schema)

    def encode_chunk(chunk: dict) -> dict:
        start, text = chunk["start"], chunk["text"]
        token_count, boundaries = encoder.value.stable_boundaries(text)
        head = [
            (start + offset, count)
            for offset, count in boundaries.items()
            if offset < 2 * overlap
        ]
        tail_start = len(text) - 2 * overlap
        tail = [
            (start + offset, count)
            for offset, count in boundaries.items()
            if offset >= tail_start
        ]
        return {**chunk, "tokens": token_count, "head": head, "tail": tail}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [encode_chunk(row) for row in batch.to_pylist()], arrow_schema
            )

    return chunks_df.mapInArrow(encode_batches, schema)


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Sum the chunk token counts for each text without double-counting the overlaps.

    Each chunk contributes its tokens before the last boundary it shares with the next chunk, minus
    the next chunk's tokens before that boundary. The final chunk contributes all its tokens.
    """
    chunk_window = Window.partitionBy("digest").orderBy("start")
    paired_df = encoded_df.withColumn("next_head", lead("head").over(chunk_window))
    boundary = array_max(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = when(col("next_head").isNull(), col("tokens")).otherwise(
        try_element_at("tail", boundary) - try_element_at("next_head", boundary)
    )
    return paired_df.groupBy("digest").agg(
        F.sum(net_tokens).alias("n_tokens"),
        bool_and(net_tokens.isNotNull()).alias("aligned"),
    )
