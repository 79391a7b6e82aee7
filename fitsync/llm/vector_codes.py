"""Product quantisation of vectors to one byte per subvector, using exact integer arithmetic.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). Each
training iteration is one scan: tasks assign subvectors to centroids (see ``walsh``) and compute
partial sums per centroid, so no vectors are shuffled and duplicates cause no skew. Integer sums are
order-independent, so the codebooks are deterministic across partitionings and task retries.

Input tables have ``vec_id`` and ``embedding`` columns. Rows whose vector is null, or contains a
null or non-finite component, are dropped. Short or empty vectors are zero-padded.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from fitsync.llm.arrays import ragged_indices
from fitsync.llm.batches import temp_column_name
from fitsync.llm.storage import workspace
from fitsync.llm.walsh import nearest_entries, next_power_of_two
from fitsync.sources import folders

# Limits the codebook size, since codebooks are broadcast and their sums collected to the driver.
MAX_CODEBOOK_VALUES = 2**22

_CODEBOOKS_FILE = "codebooks.json"
_MAX_INT64 = 2**63 - 1
_MAX_VALUES_PER_BATCH = 2**20

# Partial sums are split into digits of this many bits, so that Spark can sum them as longs without
# overflow for any number of tasks.
_DIGIT_BITS = 31


@dataclass(frozen=True)
class Quantizer:
    """Quantisation settings. A component ``x`` is represented as ``floor(x * 2 ** fraction_bits)``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    fraction_bits: int = 12

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= 256 or self.fraction_bits < 0:
            raise ValueError(
                "A code needs a part, 1 to 256 entries and a scale of at least 1"
            )


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids. ``entries`` is indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest centroid indices and squared errors for each batch of vectors."""
        num_subspaces, num_centroids, subvector_dim = self.entries.shape
        if len(vectors) and not num_centroids:
            raise ValueError(
                "The codebooks have no entries, as they were trained on no vector"
            )
        batch_size = (
            _MAX_VALUES_PER_BATCH // (num_subspaces * subvector_dim + num_centroids) + 1
        )
        for start in range(0, len(vectors), batch_size):
            subvectors = _quantize_subvectors(
                vectors[start : start + batch_size],
                num_subspaces,
                subvector_dim,
                self.scale,
            )
            max_abs = int(max(np.abs(subvectors).max(), np.abs(self.entries).max()))
            fits_int64 = (
                num_subspaces * (2 * max_abs * next_power_of_two(subvector_dim)) ** 2
                <= _MAX_INT64
            )
            subvectors = subvectors.astype(np.int64 if fits_int64 else object)
            assignments, distances = zip(
                *map(nearest_entries, subvectors, self.entries.astype(subvectors.dtype))
            )
            yield subvectors, np.stack(assignments), sum(distances)


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    return df.filter(forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf))


def train_codebooks(df: DataFrame, quantizer: Quantizer = Quantizer()) -> Codebooks:
    """Train one codebook per equal-width subspace by running Lloyd's algorithm on all vectors.

    Centroids are initialised from the vectors with the smallest ids; null ids sort last and ties
    are broken by the vector. If there are too few vectors, the codebooks have fewer centroids. Each
    iteration moves a centroid to the mean of its assigned subvectors, rounded down, and leaves the
    centroid of an empty cluster unchanged. Rows are not deduplicated.
    """
    scale = 2**quantizer.fraction_bits
    with workspace(df.sparkSession) as store:
        vectors_df = store(filter_finite_vectors(df.select("vec_id", "embedding")))
        max_dim = vectors_df.agg(F.max(size("embedding"))).first()[0]
        subvector_dim = math.ceil((max_dim or 1) / quantizer.parts)
        if quantizer.parts * quantizer.entries * subvector_dim > MAX_CODEBOOK_VALUES:
            raise ValueError(
                f"The codebooks would hold over {MAX_CODEBOOK_VALUES} integers"
            )
        seed_vectors = vectors_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
            quantizer.entries
        )
        seed_vectors = seed_vectors.toArrow()["embedding"].combine_chunks()
        codebooks = Codebooks(
            _quantize_subvectors(seed_vectors, quantizer.parts, subvector_dim, scale),
            scale,
        )
        for _ in range(quantizer.rounds if len(seed_vectors) else 0):
            codebooks = _update_centroids(codebooks, vectors_df.select("embedding"))
        return codebooks


def encode_vectors(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, with one nearest-centroid index byte per subvector, and the squared ``error``.

    Ties go to the lowest centroid index. The error uses the fixed-point scale and is null if it
    overflows a long. A vector longer than the codebooks' dimension raises an error.
    """
    broadcast_codebooks = df.sparkSession.sparkContext.broadcast(codebooks)

    def encode(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, assignments, batch_errors in broadcast_codebooks.value.assign(vectors):
            codes += map(bytes, assignments.T.astype(np.uint8))
            errors += [
                error if error <= _MAX_INT64 else None
                for error in batch_errors.tolist()
            ]
        columns = pa.array(codes, pa.binary()), pa.array(errors, pa.int64())
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    encode_udf = arrow_udf(encode, "code binary, error long").asNondeterministic()
    result_col = temp_column_name()
    return (
        filter_finite_vectors(df)
        .withColumn(result_col, encode_udf("embedding"))
        .withColumns({name: col(result_col)[name] for name in ("code", "error")})
        .drop(result_col)
    )


def decode_vectors(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the concatenated centroids that ``code`` refers to, in the original scale."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(
        (codebooks.entries / codebooks.scale).astype(float)
    )

    def decode(codes: pa.Array) -> pa.Array:
        centroids = broadcast_centroids.value
        subspace_idx = np.arange(len(broadcast_centroids.value))
        decoded = (
            code and centroids[subspace_idx, list(code)].ravel()
            for code in codes.to_pylist()
        )
        return pa.array(list(decoded), pa.list_(pa.float64()))

    return df.withColumn("decoded", arrow_udf(decode, "array<double>")("code"))


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Save codebooks losslessly to a new folder. Never overwrites, as stored codes depend on them."""
    path = path.rstrip("/")
    values = list(map(int, codebooks.entries.ravel()))
    payload = json.dumps(
        {"scale": codebooks.scale, "shape": codebooks.entries.shape, "values": values}
    )
    if folders.exists(spark, path) or not folders.create_if_absent(
        spark, path, _CODEBOOKS_FILE, payload
    ):
        raise FileExistsError(path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load saved codebooks, so that a later job can decode existing codes or encode new vectors."""
    payload = json.loads(folders.read_text(spark, f"{path}/{_CODEBOOKS_FILE}"))
    centroids = np.array(payload["values"], object).reshape(payload["shape"])
    return Codebooks(_downcast_if_safe(centroids), payload["scale"])


def _quantize_subvectors(
    vectors: pa.Array, num_subspaces: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Convert vectors to fixed-point integers indexed by (subspace, vector, component)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if np.abs(values).max(initial=0) < _MAX_INT64 // (2 * scale):
        values = np.floor(values * scale).astype(np.int64)
    else:
        values = np.array(
            [math.floor(Fraction(value) * scale) for value in values], object
        )
    row_idx, component_idx = ragged_indices(pc.list_value_length(vectors).to_numpy())
    if component_idx.max(initial=0) >= num_subspaces * subvector_dim:
        raise ValueError(
            f"The codebooks are for vectors of up to {num_subspaces * subvector_dim} components"
        )
    padded = np.zeros((len(vectors), num_subspaces * subvector_dim), values.dtype)
    padded[row_idx, component_idx] = values
    return padded.reshape(-1, num_subspaces, subvector_dim).swapaxes(0, 1)


def _update_centroids(codebooks: Codebooks, vectors_df: DataFrame) -> Codebooks:
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape
    # The extra slot after each centroid's component sums holds its subvector count.
    shape = num_subspaces, num_centroids, subvector_dim + 1
    broadcast_codebooks = vectors_df.sparkSession.sparkContext.broadcast(codebooks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_sums = np.zeros(shape, object)
        for batch in batches:
            for subvectors, assignments, _ in broadcast_codebooks.value.assign(
                batch["embedding"]
            ):
                batch_sums = np.zeros(shape, subvectors.dtype)
                augmented = np.insert(subvectors, subvector_dim, 1, axis=2)
                np.add.at(
                    batch_sums,
                    (np.arange(num_subspaces)[:, None], assignments),
                    augmented,
                )
                partition_sums += batch_sums.astype(object)
        yield from _split_into_digits(partition_sums.ravel())

    digits_df = vectors_df.mapInArrow(
        compute_partial_sums, "cell long, shift long, digit long"
    )
    digit_sums = digits_df.groupBy("cell", "shift").agg(F.sum("digit")).toArrow()
    broadcast_codebooks.destroy()
    cell, shift, digit = (column.to_numpy() for column in digit_sums.columns)
    totals = np.zeros(shape, object)
    np.add.at(totals.ravel(), cell, digit.astype(object) << shift.astype(object))
    sums, counts = np.split(totals, [subvector_dim], axis=2)
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=_downcast_if_safe(means))


def _downcast_if_safe(integers: np.ndarray) -> np.ndarray:
    fits_int64 = np.abs(integers).max(initial=0) < _MAX_INT64
    return integers.astype(np.int64) if fits_int64 else integers


def _split_into_digits(integers: np.ndarray) -> Iterator[pa.RecordBatch]:
    signs = np.sign(integers)
    remaining = np.abs(integers)
    shift = 0
    while len(cells := np.flatnonzero(remaining)):
        digit = (signs[cells] * (remaining[cells] % 2**_DIGIT_BITS)).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "shift": np.full(len(cells), shift), "digit": digit}
        )
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS
