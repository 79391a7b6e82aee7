"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

In every stage, empty input produces empty output, texts are never truncated, and extra columns are
passed through unchanged, regardless of their names or whether they contain nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from fitsync.llm.decontamination import drop_leaks, find_leaks
from fitsync.llm.jaccard import SimilarityConfig, drop_near_duplicates
from fitsync.llm.mixing import mix_sources, explode_copies
from fitsync.llm.quality_classifier import score_quality, train_classifier
from fitsync.llm.queries import (
    assign_round_robin_weights,
    quality_labels,
    read_documents,
    read_table,
)
from fitsync.llm.repeats import remove_repeated_substrings
from fitsync.llm.storage import stored, workspace

NEAR_DUPLICATE = SimilarityConfig(words=5, percent=80)

# About 50 tokens. A passage of over 50 words exceeds this if its words average three letters.
REPEAT_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled rows of ``documents``.

    Null, empty and very long texts are scored normally, and duplicate rows get the same prediction.
    A score of exactly 0.5 passes, so every document is kept when there are no labels.
    """
    model = train_classifier(
        read_documents(spark, sf_dir), quality_labels(spark, sf_dir)
    )
    return _restore_columns(
        score_quality(_nest_passthrough_columns(docs), model).filter("predicted = 1"),
        docs,
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id (nulls last) in each cluster of exact and near duplicates.

    Null, empty and blank texts match nothing and are kept. Rows with the same id and text are
    deduplicated to one.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and update ``n_chars`` for modified texts.

    Documents reduced to whitespace are dropped. Unmodified documents are kept, even if their text
    is null or empty. Repeats are also detected across duplicate rows and within a single text.
    """
    is_modified = size("spans") > 0
    deduped_df = remove_repeated_substrings(
        _nest_passthrough_columns(docs), REPEAT_BYTES
    )
    retained_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return _restore_columns(retained_df, docs)
    length = when(is_modified, F.length("text")).otherwise(col("others.n_chars"))
    return _restore_columns(retained_df, docs, n_chars=length)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere, including their duplicate rows.

    Null and empty texts never match, and an empty benchmark drops nothing.
    """
    return drop_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled into the mix, numbered in ``copy``.

    If that column already exists, underscores are appended to the new column's name. A null source
    is treated as a separate source, and a null or empty text has zero words. Duplicate rows are
    counted and sampled individually; if they tie at the cutoff, only enough to fill the remaining
    slots are selected.
    """
    copy_col_name = "copy"
    while copy_col_name in map(str.lower, docs.columns):
        copy_col_name += "_"
    mixed_df = mix_sources(
        _nest_passthrough_columns(docs, "doc_id", "source"),
        assign_round_robin_weights(docs),
    )
    return _restore_columns(
        explode_copies(mixed_df), docs, **{copy_col_name: col("copy")}
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    *filter_stages, (_, mix_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(mix_stage(spark, docs, sf_dir))


def _nest_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid collisions with operator output."""
    return docs.select(
        struct("*").dropFields("text").alias("others"), "text", *required_cols
    )


def _restore_columns(
    rows: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    return rows.select(
        *[column.alias(name) for name, column in (columns | overrides).items()]
    )
