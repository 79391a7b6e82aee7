"""A supervised text classifier over averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): words and
their character n-grams are hashed to learned embeddings, each text is represented by its mean
embedding, and a softmax layer predicts the class. Stochastic gradient descent runs in parallel on
shards of the training sample, and the weights are averaged after each pass (McDonald, Hall and
Mann, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fitsync.llm.arrays import lengths_to_offsets, row_sums, count_by_key
from fitsync.llm.batches import slice_by_bytes, with_text_metrics
from fitsync.llm.sampling import SampleLimit, build_sampling_keys
from fitsync.llm.storage import workspace
from fitsync.llm.words import WordSpans, is_whitespace, text_bytes

BUCKET_BITS = 17
CHAR_NGRAM_LENGTHS = range(3, 6)

# Two special features follow the hash buckets. The first occurs once per text, so its weight in the
# mean encodes text length. The second counts words in repeated phrases, which averaging would hide.
_END_OF_TEXT = 2**BUCKET_BITS
_REPEATED_WORD = _END_OF_TEXT + 1
_NUM_EMBEDDINGS = _REPEATED_WORD + 1

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sample`` caps the labelled rows used; the model size is fixed."""

    sample: SampleLimit = SampleLimit(documents=12_000, text_bytes=32 * 1024**2)
    dimensions: int = 8
    shards: int = 6
    passes: int = 3
    # A shard with fewer examples than this iterates over them several times per pass.
    steps_per_pass: int = 1500
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Model weights in a single matrix: the embeddings, then two rows for the output layer."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, dimensions: int, seed: int) -> SubwordModel:
        weights = np.zeros((_NUM_EMBEDDINGS + 2, dimensions), np.float32)
        rng = np.random.default_rng(seed)
        weights[_NUM_EMBEDDINGS:] = rng.normal(0, dimensions**-0.5, (2, dimensions))
        return cls(weights)

    def margins(self) -> np.ndarray:
        """Return the log odds of class 1 per feature. A text's log odds are its features' mean."""
        return self.weights[:_NUM_EMBEDDINGS] @ (self.weights[-1] - self.weights[-2])

    def step(self, example: Example, label: int, rate: float) -> None:
        """Apply one gradient step on the cross-entropy loss of a single example."""
        feature_ids, frequencies = example
        embeddings = self.weights.take(feature_ids, axis=0)
        output_layer = self.weights[_NUM_EMBEDDINGS:]
        mean = frequencies @ embeddings
        logits = output_layer @ mean
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        # Normalize so that the update to the mean embedding is independent of text length.
        step_sizes = frequencies * (rate / (frequencies @ frequencies))
        self.weights[feature_ids] = embeddings - np.outer(
            step_sizes, error @ output_layer
        )
        output_layer -= rate * np.outer(error, mean) / (1 + mean @ mean)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Other label values, null labels and labels with no matching document are ignored. Duplicate rows
    count once, and a text with both labels is an example of both classes. With no training
    examples, every score is 0.5. The model does not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    sample_df = config.sample.take(
        docs, build_sampling_keys(docs, "doc_id").join(valid_labels, "doc_id")
    )
    shard = pmod(xxhash64("key", lit(config.seed)), lit(config.shards))
    model = SubwordModel.untrained(config.dimensions, config.seed)
    with workspace(spark) as materialize:
        label = col("label").cast("int")
        examples = materialize(
            sample_df.select(shard.cast("int").alias("shard"), "draw", label, "text")
        )
        for epoch in range(config.passes):
            model = _train_averaged_epoch(examples, model, epoch, config)
    return model


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text, and ``predicted`` (0 or 1).

    A null or empty text is scored using only the end-of-text feature. A score of 0.5 predicts 1.
    """
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(model.margins())

    def score_batch(texts: pa.Array) -> dict:
        margin_sums = np.zeros(len(texts))
        feature_counts = np.zeros(len(texts))
        for feature_ids, offsets in _extract_features(texts):
            margin_sums += row_sums(
                broadcast_margins.value.take(feature_ids), offsets, np.float64
            )
            feature_counts += np.diff(offsets)
        scores = 0.5 + 0.5 * np.tanh(margin_sums / feature_counts / 2)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_text_metrics(docs, score_batch, "score double, predicted int")


def _train_averaged_epoch(
    examples: DataFrame, model: SubwordModel, epoch: int, config: TrainingConfig
) -> SubwordModel:
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(model.weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        bags = list(_build_feature_bags(shard["text"].combine_chunks()))
        labels = shard["label"].to_pylist()
        local_model = SubwordModel(broadcast_weights.value.copy())
        rng = np.random.default_rng([config.seed, epoch])
        local_epochs = math.ceil(config.steps_per_pass / len(bags))
        order = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(local_epochs)]
        )
        for step, row in enumerate(order):
            progress = (epoch + step / len(order)) / config.passes
            local_model.step(
                bags[row], labels[row], config.learning_rate * (1 - progress)
            )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [len(bags)],
                "weights": [local_model.weights.tobytes()],
            }
        )

    def average_weights(shard_models: pa.Table) -> pa.Table:
        shard_models = shard_models.sort_by("shard")
        sizes = shard_models["size"].to_pylist()
        shard_weights = (
            np.frombuffer(blob.as_buffer(), np.float32)
            for blob in shard_models["weights"]
        )
        mean = sum(size * weights for size, weights in zip(sizes, shard_weights)) / sum(
            sizes
        )
        return pa.table({"weights": [mean.tobytes()]})

    shards = examples.repartitionById(config.shards, "shard").groupBy("shard")
    shard_models_df = shards.applyInArrow(
        train_shard, "shard int, size long, weights binary"
    )
    for (weights,) in (
        shard_models_df.groupBy()
        .applyInArrow(average_weights, "weights binary")
        .collect()
    ):
        model = SubwordModel(
            np.frombuffer(weights, np.float32).reshape(model.weights.shape)
        )
    broadcast_weights.destroy()
    return model


def _build_feature_bags(texts: pa.Array) -> Iterator[Example]:
    """Yield the distinct feature ids of each text and their relative frequencies."""
    for text_slice in slice_by_bytes(texts):
        features_by_type = [
            [feature_ids[start:end] for start, end in pairwise(offsets)]
            for feature_ids, offsets in _extract_features(texts[text_slice])
        ]
        for text_features in zip(*features_by_type):
            feature_ids, counts = count_by_key(
                np.concatenate(text_features, dtype=np.int32, casting="unsafe")
            )
            yield feature_ids, (counts / counts.sum()).astype(np.float32)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array ``(feature_ids, offsets)`` per feature type, with one row per text."""
    yield np.full(len(texts), _END_OF_TEXT), np.arange(len(texts) + 1)

    words = WordSpans.of(texts)
    hashes = words.hashes()
    yield (hashes >> (64 - BUCKET_BITS)).view(np.int64), words.bounds
    repeat_offsets = lengths_to_offsets(
        row_sums(words.in_repeated_window(hashes, 3), words.bounds)
    )
    yield np.full(repeat_offsets[-1], _REPEATED_WORD), repeat_offsets

    # An n-gram may start or end with whitespace, which marks a word boundary.
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        str(text_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    in_word = ~is_whitespace(code_points)
    ngram_hashes = code_points * _ODD_MULTIPLIER
    is_valid = np.ones(len(code_points), bool)
    for length in range(2, CHAR_NGRAM_LENGTHS.stop):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[length - 1 :]) * _ODD_MULTIPLIER
        is_valid = is_valid[:-1] & (in_word[length - 2 : -1] | (length == 2))
        if length in CHAR_NGRAM_LENGTHS:
            starts = np.flatnonzero(is_valid)
            yield ngram_hashes.take(starts) >> (32 - BUCKET_BITS), np.searchsorted(
                starts, offsets
            )
