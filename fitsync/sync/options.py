"""Configuration options for a sync run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace

from fitsync.functions.payload import CLOCK_SHIFT_HOURS
from fitsync.sync.leases import LEASE_SECONDS, LeaseRequest

# Maximum rows sent per company in one run, and maximum rows per request.
DEFAULT_CAP = 20
DEFAULT_BATCH_SIZE = 20

REQUESTS_PER_TASK = 500


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_execution_id() -> str:
    return str(uuid.uuid4())


def format_version(timestamp: datetime) -> str:
    """Format a version as an ISO 8601 timestamp, so that versions sort lexicographically."""
    return f"{timestamp.isoformat(timespec='milliseconds')}Z"


@dataclass(frozen=True)
class RunOptions:
    """Options for a single sync run.

    Attributes:
        execution_id: Identifies the run in its requests, audit export and log. The
            ``{company_id}`` placeholder is substituted in requests and reports.
        run_at: The run timestamp, in UTC.
        dry_run: Build the requests and the audit export without sending or committing anything.
        compare_version: The snapshot to compare against instead of the stored cursor: a DataFrame
            of ``company_id`` and ``version``, or a single version. A single version applies to
            ``company_id`` if set, and otherwise to every company that has that snapshot.
        cap: Maximum rows to send per company. ``None`` sends the entire backlog.
        batch_size: Maximum rows per request.
        requests_per_task: Maximum requests that are reposted if an executor is lost.
        connections: Maximum concurrent requests. ``None`` uses one connection per core.
        audit: Write the full extract as CSV.
        strict_dates: Fail before sending anything if an outgoing judgement date cannot be parsed.
        shift_hours: Hours subtracted from local visit times. ``None`` sends true UTC instead.
        company_id: The company of a single-company run. It gets a result even if it has no rows.
        companies: A DataFrame of companies that get a result even if they have no rows. Its
            ``version`` column, if present, is reported as each company's version.
        lease_seconds: How long after the run dies another run may take over its companies. An
            active run keeps renewing its lease, however long a step takes.
        take_over: Take over the lease of a run known to be dead without waiting for it to expire.
    """

    execution_id: str = field(default_factory=new_execution_id)
    run_at: datetime = field(default_factory=utc_now)
    dry_run: bool = False
    compare_version: str | DataFrame | None = None
    cap: int | None = DEFAULT_CAP
    batch_size: int = DEFAULT_BATCH_SIZE
    requests_per_task: int = REQUESTS_PER_TASK
    connections: int | None = None
    audit: bool = True
    strict_dates: bool = False
    shift_hours: int | None = CLOCK_SHIFT_HOURS
    company_id: int | None = None
    companies: DataFrame | None = None
    lease_seconds: float = LEASE_SECONDS
    take_over: bool = False

    def __post_init__(self) -> None:
        for name in ("cap", "batch_size", "requests_per_task", "connections"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    def claim(self) -> LeaseRequest:
        """Build the lease request for this run.

        Runs with the same baseline may resume each other. A DataFrame of versions is always
        treated as a distinct baseline.
        """
        baseline = self.compare_version
        if baseline is None:
            purpose = "cursor"
        else:
            purpose = (
                f"version {baseline}"
                if isinstance(baseline, str)
                else f"table {uuid.uuid4()}"
            )
        return LeaseRequest(
            self.company_id, purpose, self.lease_seconds, self.take_over
        )

    def execution_id_column(self) -> Column:
        company_id = col("company_id").cast("string")
        return replace(lit(self.execution_id), lit("{company_id}"), company_id)
