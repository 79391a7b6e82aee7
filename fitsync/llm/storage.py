"""Intermediate tables in shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fitsync.session import (
    configure_session,
    materialize,
    materialize_bucketed,
    scratch_folder,
    write_and_read,
)

MaterializeFn = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Shuffle files are never read again once the table is written, so delete them to free disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A row can be several megabytes, and by default Parquet only checks page size every 100 rows.
    "parquet.page.size.row.check.min": "4",
}


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a table that is deleted when the application ends."""
    with _use_write_conf(rows.sparkSession):
        return materialize(rows)


def persist_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like ``stored``, but bucketed by a unique key so joins on it do not shuffle this table."""
    with _use_write_conf(rows.sparkSession):
        return materialize_bucketed(rows, key, buckets)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()

    def materialize_temp(rows: DataFrame) -> DataFrame:
        with _use_write_conf(spark):
            return write_and_read(rows, f"{scratch_dir}/{next(table_ids)}")

    with scratch_folder(spark) as scratch_dir:
        yield materialize_temp


@contextmanager
def _use_write_conf(spark: SparkSession) -> Iterator[None]:
    conf = configure_session(spark).conf
    missing_keys = [key for key in _WRITE_CONF if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, _WRITE_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            conf.unset(key)
