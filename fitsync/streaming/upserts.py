"""Streaming upserts into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from fitsync.sources.stored_table import StoredTable

# Maximum input size per micro-batch, so that a large backlog is committed incrementally.
BATCH_BYTES = 64 * 1024**3


def process_available_batches(
    stream: DataFrame, output: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` at least once for each available micro-batch, with its batch ID."""
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert_aggregation(
    aggregation: DataFrame,
    output: str,
    keys: Sequence[str],
    absent: Column | None = None,
) -> DataFrame:
    """Upsert every group changed by the available input and return the full table.

    Groups matching ``absent`` are deleted from the table. Each update carries the group's full
    value rather than a delta, so replaying a micro-batch after a restart is idempotent.
    """
    table = StoredTable(
        aggregation.sparkSession, f"{output}/table", aggregation.schema, keys
    )
    process_available_batches(
        aggregation, output, lambda batch_df, _: table.upsert(batch_df, delete=absent)
    )
    return table.read()
