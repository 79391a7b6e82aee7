"""Renew a lease while its holder is running, and cancel the holder's jobs if the lease is lost.

A comparison or a wave of requests can outlast any reasonable lease duration. A background thread
therefore renews the lease, which expires only if the job dies or loses access to its storage.
If the thread detects a takeover, it cancels the holder's Spark jobs. The old holder then stops
posting within one heartbeat, instead of finishing its wave concurrently with the new holder.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from fitsync.sources.folders import CorruptStoreError
from fitsync.sync.leases import ConcurrentRunError, Lease
from fitsync.sync.log import log_event

_HEARTBEATS_PER_LEASE = 8
_SHORTEST_BEAT_SECONDS = 0.25
_LONGEST_BEAT_SECONDS = 30


@dataclass(frozen=True)
class LeaseHeartbeat:
    """Manages the ``leases`` in a journal document through ``read`` and ``update`` callbacks."""

    spark: SparkSession
    read: Callable[[], dict]
    update: Callable[[Callable[[dict], None]], None]

    def renew(self, lease: Lease) -> None:
        """Extend the lease once 10% of its duration has elapsed. Raise if it was taken over."""
        if lease.check(self.read()["leases"]) < 0.9 * lease.claim.seconds:
            self.update(lambda document: lease.extend(document["leases"]))

    def abandon(self, lease: Lease) -> None:
        """Release a lease without a commit, so that the next holder need not wait for expiry."""
        if lease.folder.name in self.read()["leases"]:
            self.update(lambda document: lease.abandon(document["leases"]))

    @contextmanager
    def holding(self, lease: Lease) -> Iterator[None]:
        """Renew the lease while the ``with`` block runs, and abandon it if the block fails.

        Raises ``ConcurrentRunError`` if the block's jobs are cancelled because the lease was lost.
        """
        sc = self.spark.sparkContext
        stop_event = threading.Event()
        lost_event = threading.Event()
        thread = threading.Thread(
            target=self._beat, args=(lease, stop_event, lost_event), daemon=True
        )
        sc.addJobTag(lease.folder.name)
        thread.start()
        try:
            yield
        except BaseException as error:
            if lost_event.is_set() and isinstance(error, Exception):
                raise lease.lost() from error
            self.abandon(lease)
            raise
        finally:
            stop_event.set()
            thread.join()
            sc.removeJobTag(lease.folder.name)

    def _beat(
        self, lease: Lease, stop_event: threading.Event, lost_event: threading.Event
    ) -> None:
        interval = max(
            lease.claim.seconds / _HEARTBEATS_PER_LEASE, _SHORTEST_BEAT_SECONDS
        )
        while not stop_event.wait(min(interval, _LONGEST_BEAT_SECONDS)):
            try:
                self.renew(lease)
            except ConcurrentRunError:
                lost_event.set()
                self.spark.sparkContext.cancelJobsWithTag(lease.folder.name)
            except (CorruptStoreError, OSError, Py4JError) as error:
                # Storage may recover by the next heartbeat, and commits validate the lease anyway.
                error_type = type(error).__name__
                log_event(
                    "lease_not_renewed",
                    logging.WARNING,
                    run=lease.folder.name,
                    error=error_type,
                )
