"""Queries that run the operators on a corpus directory with their production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from fitsync.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    top_collocations,
)
from fitsync.llm.decontamination import find_leaks, flag_leaks
from fitsync.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from fitsync.llm.language_id import identify_language, train_language_model
from fitsync.llm.language_model import score_texts, train_ngram_model
from fitsync.llm.mixing import mix_sources
from fitsync.llm.quality_classifier import score_quality, train_classifier
from fitsync.llm.quality_rules import apply_quality_rules
from fitsync.llm.repeats import remove_repeated_substrings
from fitsync.llm.sampling import in_fold
from fitsync.llm.simhash import cluster_by_simhash
from fitsync.llm.storage import stored
from fitsync.llm.token_counts import count_tokens
from fitsync.llm.vector_codes import Quantizer, encode_vectors, train_codebooks
from fitsync.operators.ordered import OrderedGroups
from fitsync.operators.sizes import repartition_small_input
from fitsync.session import configure_session

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 512
TOKENIZER_FILE = "byte_bpe_50k.json"
PHRASES_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{location}/{table_name}.parquet")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return repartition_small_input(read_table(spark, location, "documents"))


def quality_labels(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def assign_round_robin_weights(docs_df: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point, nulls last."""
    sources_df = docs_df.select("source").distinct().withColumn("corpus", lit(0))
    ordered_sources = OrderedGroups.of(
        sources_df, ["corpus"], [col("source").asc_nulls_last()]
    )
    weight_idx = (col("place") - 1) % len(SOURCE_WEIGHTS)
    weight = get(lit(list(SOURCE_WEIGHTS)), weight_idx.cast("int"))
    return ordered_sources.numbered("place").select("source", weight.alias("weight"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document stats and a hash of the result."""
    return remove_repeated_substrings(
        read_documents(spark, location).select("doc_id", "text"), 400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item IDs."""
    docs_df = read_documents(spark, location)
    leaks_df = find_leaks(docs_df, read_table(spark, location, "benchmark"))
    return flag_leaks(docs_df, leaks_df).select(
        "doc_id", "contaminated", "item_ids", "coverage"
    )


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_quality_rules(read_documents(spark, location))
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs_df = read_documents(spark, location)
    mixed_df = mix_sources(
        docs_df, assign_round_robin_weights(docs_df), budget=1.5, max_copies=2
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of their 3-word shingles."""
    clusters_df = cluster_near_duplicates(
        read_documents(spark, location), SimilarityConfig(3, 90)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def ngram_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    docs_df = read_documents(spark, location).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    model = train_ngram_model(docs_df.filter("NOT held_out"))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_texts(docs_df, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs_df = read_documents(spark, location).withColumn("held_out", in_fold(2, 4))
    predictions_df = identify_language(
        docs_df, train_language_model(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs_df = read_documents(spark, location)
    held_out = in_fold(1, 3)
    model = train_classifier(docs_df, quality_labels(spark, location).filter(~held_out))
    scores_df = score_quality(docs_df, model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(
    spark: SparkSession, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    counts_df = count_tokens(
        read_documents(spark, location), f"{tokenizer_dir}/{TOKENIZER_FILE}"
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def fingerprint_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance <= 4)."""
    clusters_df = cluster_by_simhash(
        read_documents(spark, location), words=4, distance=4
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters_df.withColumn("fingerprint", fingerprint_hex)


def embedding_codes(spark: SparkSession, location: str) -> DataFrame:
    """Encode each vector with product quantization over eight subvectors.

    Also returns each vector's quantization error, the total error for its label and a digest of
    the codebooks. An error that overflows a long is null, as is any sum that includes it.
    """
    vectors_df = read_table(spark, location, "embeddings")
    codebooks = train_codebooks(
        vectors_df, Quantizer(parts=8, entries=16, rounds=6, fraction_bits=12)
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    # Wrap the join key in a struct to make the join null-safe.
    label_key = struct("label").alias("label")
    codes_df = stored(
        encode_vectors(vectors_df, codebooks).select(
            "vec_id", "code", "error", label_key
        )
    )
    label_error = expr(
        "IF(count(error) = count(*), try_sum(error), NULL) AS label_error"
    )
    label_errors_df = stored(codes_df.groupBy("label").agg(label_error))
    return codes_df.join(label_errors_df, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def top_phrases(spark: SparkSession, location: str) -> DataFrame:
    """Return each language's top collocations of 2 to 5 words that occur at least 100 times."""
    config = CollocationConfig(min_count=100, max_words=5, nested_percent=100)
    phrases_df = mine_collocations(read_documents(spark, location), config)
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "words AS n"
    top_df = top_collocations(phrases_df, PHRASES_PER_LANGUAGE)
    return top_df.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
