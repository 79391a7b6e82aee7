"""Command-line interface. See ``python -m fitsync --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from numbers import Real

from fitsync.catalog import discover_jobs
from fitsync.plans.sync_job import SyncJob
from fitsync.session import build_session
from fitsync.settings import Settings, SettingsError
from fitsync.sources.snapshot_documents import read_cursors
from fitsync.streaming.recurring import LateExportError, get_export_intake
from fitsync.sync.handover import export_store, import_documents
from fitsync.sync.leases import LEASE_SECONDS, ConcurrentRunError
from fitsync.sync.log import LOGGER
from fitsync.sync.options import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_CAP,
    utc_now,
    format_version,
)
from fitsync.sync.retention import DEFAULT_RETAINED_RUNS, expire_runs
from fitsync.sync.store import SyncStore

EXIT_OK = 0
EXIT_REQUEST_FAILED = 1
EXIT_BAD_USAGE = 2
EXIT_BUSY = 3


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        settings = Settings.from_environment()
        logging.basicConfig(format="%(message)s")
        LOGGER.setLevel(settings.log_level.upper())
        flags = {
            name: getattr(arguments, name, None)
            for name in ("source", "store", "company_id")
        }
        overrides = {name: value for name, value in flags.items() if value is not None}
        return arguments.command(arguments, replace(settings, **overrides))
    except SettingsError as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_USAGE
    except ConcurrentRunError as error:
        print(error, file=sys.stderr)
        return EXIT_BUSY


def _sync(arguments: argparse.Namespace, settings: Settings) -> int:
    job = SyncJob(settings, dry_run=arguments.dry_run)
    options = {
        "compare_version": arguments.compare_version,
        "cap": None if arguments.uncapped else arguments.cap,
        "batch_size": arguments.batch_size,
        "strict_dates": arguments.strict_dates,
        "lease_seconds": arguments.lease,
        "take_over": arguments.take_over,
    }
    if arguments.true_utc:
        options["shift_hours"] = None
    if arguments.execution_id:
        options["execution_id"] = arguments.execution_id
    runs = job.extract_and_run(
        build_session(), arguments.recover_dates, arguments.drain, **options
    )
    exit_code = EXIT_OK
    indent = 2 if arguments.pretty else None
    for run in runs:
        summary = {
            "execution_id": run.options.execution_id,
            "path": run.folder.path,
            **run.totals,
        }
        print(json.dumps(summary, indent=indent))
        if settings.company() is not None:
            results_df = run.results().drop(
                *([] if arguments.show_request else ["request_body"])
            )
            for result in results_df.orderBy("batch_no").toLocalIterator():
                print(json.dumps(result.asDict(), indent=indent))
        if run.totals["failed_requests"]:
            exit_code = EXIT_REQUEST_FAILED
    return exit_code


def _follow(arguments: argparse.Namespace, settings: Settings) -> int:
    job = SyncJob(settings)
    spark, exit_code = build_session(), EXIT_OK
    lease_options = {"lease_seconds": arguments.lease, "take_over": arguments.take_over}
    while True:
        try:
            job.follow(spark, arguments.manifests, **lease_options)
        except ConcurrentRunError as error:
            if not arguments.every:
                raise
            print(error, file=sys.stderr)
        except LateExportError as error:
            print(error, file=sys.stderr)
            exit_code = EXIT_REQUEST_FAILED
        if not arguments.every:
            return exit_code
        lease_options["take_over"] = False
        time.sleep(arguments.every)


def _status(arguments: argparse.Namespace, settings: Settings) -> int:
    settings.require("store")
    company_id = settings.company()
    store = SyncStore(build_session(), settings.store)
    if arguments.waiting:
        exports_df = (
            get_export_intake(store)
            .exports()
            .filter("NOT handled_rows <=> distinct_rows")
        )
        status_df = exports_df.select(
            *exports_df.columns[:2], "declared_rows", "distinct_rows", "late_rows"
        )
    else:
        status_df = (
            store.failed_codes(company_id)
            if arguments.failed_codes
            else store.state(company_id)
        )
    if company_id is not None:
        status_df = status_df.filter(status_df["company_id"] == company_id)
    if arguments.result:
        status_df.write.parquet(arguments.result)
    else:
        for row in status_df.orderBy(status_df.columns[:2]).toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
    return EXIT_OK


def _compact(_: argparse.Namespace, settings: Settings) -> int:
    settings.require("store")
    SyncStore(build_session(), settings.store).compact(format_version(utc_now()))
    return EXIT_OK


def _expire(arguments: argparse.Namespace, settings: Settings) -> int:
    settings.require("store")
    store = SyncStore(build_session(), settings.store)
    for path in (
        expire_runs(store, arguments.keep) + get_export_intake(store).unused_folders()
    ):
        print(path)
    return EXIT_OK


def _import(arguments: argparse.Namespace, settings: Settings) -> int:
    settings.require("store")
    company_id = settings.company()
    store = SyncStore(build_session(), settings.store)
    cursors = arguments.cursors and read_cursors(store.spark, arguments.cursors)
    import_documents(
        store, arguments.documents, company_id, cursors or arguments.cursor
    )
    return EXIT_OK


def _export(arguments: argparse.Namespace, settings: Settings) -> int:
    settings.require("store")
    company_id = settings.company()
    export_store(
        SyncStore(build_session(), settings.store), arguments.folder, company_id
    )
    return EXIT_OK


def _list_jobs(_: argparse.Namespace, __: Settings) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return EXIT_OK


def _run_job(arguments: argparse.Namespace, settings: Settings) -> int:
    settings.require("source")
    job = discover_jobs().get(arguments.name)
    if job is None:
        raise SettingsError(
            f"There is no job {arguments.name}; the command 'jobs' lists them"
        )
    parameters = _parse_job_parameters(job, arguments.parameters)
    result_df = job(build_session(), settings.source, **parameters)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show()
    return EXIT_OK


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse ``name=value`` pairs, casting each value to its default's type if that is numeric."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    param_types = {
        p.name: type(p.default) if isinstance(p.default, Real) else str
        for p in optional_params
    }
    try:
        pairs = [assignment.split("=", 1) for assignment in assignments]
        return {name: param_types[name](value) for name, value in pairs}
    except (KeyError, ValueError) as error:
        usage = (
            " ".join(f"{p.name}={p.default}" for p in optional_params)
            or "no parameters"
        )
        raise SettingsError(f"{job.__name__} takes: {usage}") from error


def _at_least_one(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitsync",
        epilog="Settings also come from FITSYNC_* variables; a flag wins.",
    )
    commands = parser.add_subparsers(required=True)

    sync = commands.add_parser("sync", help="extract, audit, deliver and commit")
    sync.set_defaults(command=_sync)
    sync.add_argument("--dry-run", action="store_true", help="send and commit nothing")
    sync.add_argument(
        "--compare-version", help="a snapshot to use in place of the cursor"
    )
    sync.add_argument("--execution-id", help="a name for the run; random by default")
    sync.add_argument(
        "--cap", type=_at_least_one, default=DEFAULT_CAP, help="rows per company"
    )
    sync.add_argument("--uncapped", action="store_true", help="send the whole backlog")
    sync.add_argument(
        "--drain", action="store_true", help="repeat until nothing is accepted"
    )
    sync.add_argument("--batch-size", type=_at_least_one, default=DEFAULT_BATCH_SIZE)
    sync.add_argument(
        "--true-utc", action="store_true", help="send visit times without the shift"
    )
    sync.add_argument(
        "--recover-dates", action="store_true", help="read non-ISO judgement dates"
    )
    sync.add_argument(
        "--strict-dates", action="store_true", help="fail on an unreadable one"
    )
    sync.add_argument(
        "--pretty", action="store_true", help="indent the printed summary"
    )
    sync.add_argument(
        "--show-request", action="store_true", help="print what a dry run withheld"
    )

    follow = commands.add_parser("follow", help="sync each full export as it arrives")
    follow.set_defaults(command=_follow)
    follow.add_argument(
        "--every", type=_at_least_one, help="look again after so many seconds"
    )
    follow.add_argument(
        "--manifests", help="their row counts; export_manifests.parquet by default"
    )

    status = commands.add_parser(
        "status", help="print every company's state as a line of JSON"
    )
    status.set_defaults(command=_status)
    listing_group = status.add_mutually_exclusive_group()
    listing_group.add_argument(
        "--failed-codes", action="store_true", help="list the failed tax codes"
    )
    listing_group.add_argument(
        "--waiting", action="store_true", help="list exports that have not run"
    )
    status.add_argument("--result", help="write the rows here as Parquet instead")

    compact = commands.add_parser(
        "compact", help="keep only each employee's last accepted row"
    )
    compact.set_defaults(command=_compact)

    expire = commands.add_parser(
        "expire", help="forget old runs and list the folders set free"
    )
    expire.set_defaults(command=_expire)
    expire.add_argument(
        "--keep",
        type=_at_least_one,
        default=DEFAULT_RETAINED_RUNS,
        help="runs per company",
    )

    restore = commands.add_parser(
        "import", help="start a store from JSON snapshot documents"
    )
    restore.set_defaults(command=_import)
    restore.add_argument("documents", help="one document, or a folder of them")
    cursor_group = restore.add_mutually_exclusive_group()
    cursor_group.add_argument(
        "--cursor", help="the version to resume from; the newest by default"
    )
    cursor_group.add_argument(
        "--cursors", help="JSON lines with a company_id and its version"
    )

    export = commands.add_parser(
        "export", help="write the cursors and their snapshots as JSON"
    )
    export.set_defaults(command=_export)
    export.add_argument("folder")

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("name")
    run.add_argument("parameters", nargs="*", metavar="parameter=value")
    run.add_argument(
        "--result", help="write the result here as Parquet instead of showing some"
    )

    for command in (sync, follow):
        command.add_argument(
            "--lease",
            type=_at_least_one,
            default=LEASE_SECONDS,
            help="seconds it outlasts a kill",
        )
        command.add_argument(
            "--take-over", action="store_true", help="end the lease of a dead job"
        )
    for command in (sync, follow, run):
        command.add_argument(
            "--source", help="a Parquet folder, staged:<folder> or jdbc:<address>"
        )
    for command in (sync, follow, status, compact, expire, restore, export):
        command.add_argument(
            "--store", help="the folder for audit exports, snapshots and state"
        )
    for command in (sync, follow, status, restore, export):
        command.add_argument("--company-id", help="one company's id, or 'all'")
    return parser
