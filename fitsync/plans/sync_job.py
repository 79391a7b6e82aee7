"""Scheduled job that syncs records from the source tables to the receiver."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitsync.plans.archive.versions import export_rows
from fitsync.plans.extract.records import build_extract
from fitsync.settings import RECEIVER_LOGIN_SETTINGS, Settings
from fitsync.sources.tables import ParquetSource, Source, open_source
from fitsync.streaming.recurring import sync_arrived_exports
from fitsync.sync.drain import drain
from fitsync.sync.log import log_event
from fitsync.sync.options import RunOptions
from fitsync.sync.receivers import Receiver, describe_masked_request
from fitsync.sync.run import Extract, SyncRun, materialize_extract, run_sync
from fitsync.sync.store import SyncStore


class SyncJob:
    """Sync job that validates its settings on construction, before a Spark session is needed.

    Either the ``dry_run`` argument or the setting of the same name enables dry-run mode, which needs
    no credentials. Without a ``receiver``, live runs post to the configured endpoint. ``company_id``
    is then required, so that a receiver never gets every company's records by default.
    """

    def __init__(
        self,
        settings: Settings,
        receiver: Receiver | None = None,
        dry_run: bool = False,
    ):
        self.dry_run = dry_run or settings.dry_run
        use_http = receiver is None and not self.dry_run
        settings.require(
            "source",
            "store",
            *(["company_id", *RECEIVER_LOGIN_SETTINGS] if use_http else []),
        )
        self._settings = settings
        self._receiver = settings.http_receiver() if use_http else receiver
        self._connections = settings.connections if use_http else None
        self._company = settings.company()

    def extract(self, spark: SparkSession, recover_dates: bool = False) -> DataFrame:
        """Build the extract from the current source tables and materialize it for one or more runs."""
        extract_df = build_extract(self._source(spark), self._company, recover_dates)
        return materialize_extract(extract_df.withColumnRenamed("patient_id", "row_id"))

    def run(self, extract_df: DataFrame, **options) -> SyncRun:
        """Run one sync from the stored state. ``options`` are passed to ``RunOptions``.

        Every company with an office or stored state is included, even if its extract is empty.
        """
        return self._run(extract_df.sparkSession, extract_df, **options)

    def extract_and_run(
        self,
        spark: SparkSession,
        recover_dates: bool = False,
        repeat: bool = False,
        **options,
    ) -> Iterable[SyncRun]:
        """Acquire the lease, extract and sync. With ``repeat``, continue while rows are accepted.

        Extracting before acquiring the lease would let a concurrent job sync in between, and this
        job would then overwrite newer values with stale ones. Acquiring it first also rejects a
        concurrent job before it reads the source.
        """
        extract_fn = partial(self.extract, spark, recover_dates)
        run_fn = partial(self._run, spark)
        return (
            drain(extract_fn, run_fn, **options)
            if repeat
            else [run_fn(extract_fn, **options)]
        )

    def follow(
        self, spark: SparkSession, manifests: str | None = None, **options
    ) -> None:
        """Stream ``stored_rows`` instead of extracting, syncing each export once it is complete.

        Completeness is checked against the export's manifest.
        """
        source = ParquetSource(spark, self._settings.source)
        streams = [
            export_rows(source.stream("stored_rows")),
            source.manifests(manifests),
        ]
        if self._company is not None:
            streams = [df.filter(col("company_id") == self._company) for df in streams]
        options = {"connections": self._connections, **options, "dry_run": self.dry_run}
        store = SyncStore(spark, self._settings.store)
        sync_arrived_exports(
            *streams, store, self._receiver, company_id=self._company, **options
        )

    def _run(self, spark: SparkSession, extract: Extract, **options) -> SyncRun:
        store = SyncStore(spark, self._settings.store)
        options = {"connections": self._connections, **options}
        if self._company is None and "companies" not in options:
            offices_df = self._source(store.spark).table("offices").select("company_id")
            options["companies"] = offices_df.union(
                store.state().select("company_id")
            ).distinct()
        run_options = RunOptions(
            dry_run=self.dry_run, company_id=self._company, **options
        )
        run = run_sync(extract, store, self._receiver, run_options)
        if self.dry_run:
            log_event(
                "requests_withheld",
                execution_id=run_options.execution_id,
                bodies=f"{run.folder.path}/deliveries",
                **describe_masked_request(self._settings.endpoint),
            )
        return run

    def _source(self, spark: SparkSession) -> Source:
        return open_source(
            spark, self._settings.source, self._settings.database_options()
        )
