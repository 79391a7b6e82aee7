"""Helpers for running NumPy code over a text column in size-bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitsync.llm.arrays import lengths_to_offsets, is_run_start

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_VALUES_PER_CHUNK = 2**15
_TREE_REDUCE_FAN_IN = 1000

Columns = Mapping[str, object]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids.

    Rows share a key only if both their id and text match.
    """
    return struct("doc_id", xxhash64(sanitized_text()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def to_pyarrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // max_bytes))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def sliced(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns computed by ``metrics_fn``. Only the text column is serialized to Python."""
    arrow_schema = to_pyarrow_schema(schema)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(metrics_fn(texts[row_slice]), arrow_schema)
            for row_slice in slice_by_bytes(texts, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Spark evaluates it for a filter and again for the projection.
    metrics_udf = arrow_udf(
        compute_metrics, StructType.fromDDL(schema)
    ).asNondeterministic()
    metrics_col = temp_column_name()
    return (
        docs.drop(*arrow_schema.names)
        .withColumn(metrics_col, metrics_udf(sanitized_text()))
        .withColumns({name: col(metrics_col)[name] for name in arrow_schema.names})
        .drop(metrics_col)
    )


def aggregate_texts(
    docs: DataFrame,
    update_fn: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all texts into a fixed-shape array, updated in place by ``update_fn(acc, texts)``.

    Each task has its own accumulator. These are split into chunks and summed with a two-level tree
    reduce, so the driver collects one copy of the result regardless of the number of tasks.
    """
    schema = "part long, values binary"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for batch in sliced(batches):
            update_fn(acc, batch["text"])
        for start in range(0, acc.size, _VALUES_PER_CHUNK):
            if (values := acc.ravel()[start : start + _VALUES_PER_CHUNK]).any():
                yield pa.record_batch({"part": [start], "values": [values.tobytes()]})

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(chunk.as_buffer()) for chunk in chunks["values"])
        return pa.table({"part": chunks["part"][:1], "values": [values.tobytes()]})

    partial_sums = docs.select(sanitized_text()).mapInArrow(aggregate_partition, schema)
    branches = partial_sums.withColumn(
        "branch", floor(spark_partition_id() / _TREE_REDUCE_FAN_IN)
    )
    partial_sums = branches.groupBy("part", "branch").applyInArrow(sum_chunks, schema)
    result = np.zeros(shape)
    for start, values in (
        partial_sums.groupBy("part").applyInArrow(sum_chunks, schema).collect()
    ):
        result.ravel()[start : start + _VALUES_PER_CHUNK] = np.frombuffer(values)
    return result
