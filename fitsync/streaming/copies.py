"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per numeric key, no matter how far apart its duplicates arrive.

    In a streaming query, Spark shuffles every duplicate to the task that owns its key. Each task
    therefore deduplicates within its Arrow batches first, which reduces skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
