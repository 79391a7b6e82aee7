"""Lease-based locking: only one run at a time may post and commit for a company.

A run acquires a lease on one company, or on all, before reading its baseline. Leases are kept in
the store's log alongside its file list, so a commit validates and releases its lease atomically.
Expiry only determines when another run may take over and never allows two runs to commit: a
takeover revokes the old lease, and its holder starts no further waves (see also ``heartbeat``).

An interrupted run's lease stays on record until a later run commits for its companies. The later
run uses it to find stored responses and avoid resending those requests.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from fitsync.sources.folders import Folder

LEASE_SECONDS = 3600

_RELEASED_EXPIRY = 0


class ConcurrentRunError(RuntimeError):
    """Another run holds, or has taken over, the lease on one of this run's companies."""


@dataclass(frozen=True)
class LeaseRequest:
    """Parameters for acquiring a lease.

    Attributes:
        company_id: The company to lock, or ``None`` for all companies.
        purpose: Equal for runs that may share responses; ``None`` if the run posts nothing.
        seconds: Time after the last renewal at which the run is considered dead.
        take_over: Revoke conflicting leases even if they have not expired.
    """

    company_id: int | None = None
    purpose: str | None = None
    seconds: float = LEASE_SECONDS
    take_over: bool = False


@dataclass(frozen=True)
class Lease:
    """A lease held by a run. ``stopped`` lists the interrupted runs whose responses it may reuse.

    The methods mutate ``leases``, a dict of lease entries keyed by run folder name.
    """

    folder: Folder
    claim: LeaseRequest
    stopped: tuple[str, ...] = ()

    @classmethod
    def take(cls, leases: dict, folder: Folder, request: LeaseRequest) -> Lease:
        conflicts = {
            name: other
            for name, other in leases.items()
            if request.company_id is None
            or other["company_id"] in (None, request.company_id)
        }
        for name, other in conflicts.items():
            if (
                remaining := other["until"] - time.time()
            ) > 0 and not request.take_over:
                raise ConcurrentRunError(
                    f"Run {name} holds its lease for {remaining:.0f} more seconds"
                )
            _end_lease(leases, name)
        leases[folder.name] = {
            "company_id": request.company_id,
            "purpose": request.purpose,
            "until": time.time() + request.seconds,
        }
        resumable = (
            name
            for name, other in conflicts.items()
            if other["purpose"] == request.purpose
        )
        return cls(folder, request, tuple(resumable))

    def check(self, leases: dict) -> float:
        """Return the seconds remaining. An expired lease stays valid until it is taken over."""
        expires_at = leases.get(self.folder.name, {"until": _RELEASED_EXPIRY})["until"]
        if expires_at == _RELEASED_EXPIRY:
            raise self.lost()
        return expires_at - time.time()

    def lost(self) -> ConcurrentRunError:
        return ConcurrentRunError(f"Run {self.folder.name} has lost its lease")

    def extend(self, leases: dict) -> None:
        self.check(leases)
        leases[self.folder.name]["until"] = time.time() + self.claim.seconds

    def abandon(self, leases: dict) -> None:
        if self.folder.name in leases:
            _end_lease(leases, self.folder.name)

    def finish(self, leases: dict) -> None:
        """Release the lease on commit and clear interrupted runs' leases for the same companies."""
        self.check(leases)
        del leases[self.folder.name]
        for name, other in list(leases.items()):
            if self.claim.purpose and self.claim.company_id in (
                None,
                other["company_id"],
            ):
                del leases[name]


def _end_lease(leases: dict, name: str) -> None:
    if leases[name]["purpose"]:
        leases[name]["until"] = _RELEASED_EXPIRY
    else:
        del leases[name]
