"""Command-line interface for running warehouse jobs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import SparkRuntimeException

from stakeline.clock import business_now, date_range, yesterday
from stakeline.functions.dates import is_in_dates
from stakeline.operators.contacts import LOOKUP_MODES
from stakeline.operators.export_windows import (
    tag_with_export_request,
    get_backfill_windows,
)
from stakeline.operators.overview import with_display_headers
from stakeline.operators.runs import get_recent_runs
from stakeline.parameters import SHIPPED_THRESHOLDS, Parameters, read_thresholds
from stakeline.plans import (
    cold_storage,
    contacts,
    corrections,
    history,
    ingest,
    rebuild,
    repair,
    schedule,
)
from stakeline.plans.admission import AdmissionPolicy
from stakeline.plans.archiving import NoExportsError, archive_exports
from stakeline.plans.bulk_import import bulk_import
from stakeline.plans.compaction import compact
from stakeline.plans.daily import DailyOptions, run_daily
from stakeline.plans.feed_audit import FeedMismatchError, audit_feed, fetch_missing
from stakeline.plans.incremental import update_facts
from stakeline.plans.mart import StoredMart
from stakeline.plans.publish import (
    DisplayHeaderTarget,
    QualityCheckOptions,
    PublicationBlockedError,
    publish,
    read_snapshot_history,
)
from stakeline.plans.restatements import (
    restated_orders,
    restated_profile,
    restated_users,
    open_version,
)
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.reports import states
from stakeline.runtime import build_session, scratch
from stakeline.sources.folders import (
    HiddenFilesError,
    with_export_metadata,
    read_folder,
    watch_folder,
)
from stakeline.sources.layouts import (
    CORE_SOURCES,
    SOURCES,
    USER,
    Source,
    get_sources_by_name,
)
from stakeline.sources.storage import UnsafeStorageError
from stakeline.sources.tables import CONTACTS, LEDGER, SCHEMAS, TableFolder
from stakeline.sources.warehouse import (
    KEEP_VERSIONS,
    KEEP_WORKING_VERSIONS,
    MissingTableError,
    Warehouse,
)
from stakeline.streaming.realtime import Schedule, refresh_from_exports
from stakeline.streaming.slices import admit_arrivals

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], None]

_EXPECTED_ERRORS = (
    NoExportsError,
    HiddenFilesError,
    contacts.NoContactListsError,
    PublicationBlockedError,
    FeedMismatchError,
    MissingTableError,
    FileExistsError,
    UnsafeStorageError,
)

# Logical tables that need more than a direct read of their own files.
_VIEWS = {
    CONTACTS: contacts.stored_contacts,
    USER.fact_table: lambda warehouse: StoredMart(warehouse).users(),
    "files_to_reload": repair.files_to_reload,
}


def _parse_sources(text: str) -> tuple[Source, ...]:
    return get_sources_by_name(name.strip() for name in text.split(","))


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_setting(text: str) -> tuple[str, float]:
    key, _, value = text.partition("=")
    if key not in Parameters.names():
        raise ValueError(key)
    return key, float(value)


def _make_thresholds_loader(path: str) -> Callable[[], dict[str, float]]:
    """Validate a thresholds file up front and return a loader that re-reads it on each call."""
    try:
        read_thresholds(path)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
    return partial(read_thresholds, path)


_FLAG_KWARGS = {"action": "store_true"}
_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "folder": {"help": "folder with the files or tables to take in"},
    "table": {"help": "name of a warehouse table"},
    "dates": {**_DATE_KWARGS, "nargs": "+"},
    "settings": {"type": _parse_setting, "nargs": "+", "metavar": "KEY=VALUE"},
    "job": {"choices": schedule.MODES},
    "day": _DATE_KWARGS,
    "subject": {"choices": ["users", "orders", "profile"]},
    "version": {"type": int, "help": "number of a kept version of the warehouse"},
    "--at": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "local time of the run; now by default",
    },
    "--thresholds": {
        "type": _make_thresholds_loader,
        "metavar": "FILE",
        "help": "tuned parameters, read anew for every load",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "when slices were first expected",
    },
    "--core-sources": {
        "type": _parse_sources,
        "metavar": "SOURCES",
        "help": "fail a half-hourly run that lacks one",
    },
    "--inbox": {"help": "folder with the day's CSV exports"},
    "--date": {
        **_DATE_KWARGS,
        "help": "business day, or last day of a range; yesterday by default",
    },
    "--start": {
        **_DATE_KWARGS,
        "help": "first day of a range; the last one by default",
    },
    "--days": {
        "type": int,
        "default": corrections.REPLAY_DAYS,
        "help": "number of load dates to replay",
    },
    "--sources": {
        "type": _parse_sources,
        "help": "comma-separated choice of user, recharge, bet, withdraw and bonus",
    },
    "--skip-download": {
        **_FLAG_KWARGS,
        "help": "work from the day's existing manifest instead of the inbox",
    },
    "--newest-only": {
        **_FLAG_KWARGS,
        "help": "take only the most recently changed file of each source",
    },
    "--no-publish": {**_FLAG_KWARGS, "help": "stop before the gates"},
    "--incremental": {
        **_FLAG_KWARGS,
        "help": "merge the new rows instead of rebuilding all history",
    },
    "--require-core-sources": {
        **_FLAG_KWARGS,
        "help": "fail if a source other than bonus delivered nothing",
    },
    "--no-phone-sync": {**_FLAG_KWARGS, "help": "leave the phone book alone"},
    "--no-freshness-check": {**_FLAG_KWARGS, "help": "do not report old logins"},
    "--no-drift-check": {
        **_FLAG_KWARGS,
        "help": "do not report a lack of status changes",
    },
    "--with-contacts": {**_FLAG_KWARGS, "help": "publish the phone book too"},
    "--publish": {
        **_FLAG_KWARGS,
        "help": "publish the newest date if it passes the gates",
    },
    "--once": {**_FLAG_KWARGS, "help": "work through what has arrived, then stop"},
    "--force-publish": {
        **_FLAG_KWARGS,
        "help": "publish after every refresh, not only in even hours",
    },
    "--fetch-missing": {
        **_FLAG_KWARGS,
        "help": "append the rows that only the feed has",
    },
    "--mode": {
        "choices": list(LOOKUP_MODES),
        "default": "daily",
        "help": "which exports to search",
    },
    "--include-masked": {
        **_FLAG_KWARGS,
        "help": "also look up the masked phones of login exports",
    },
    "--limit": {"type": int, "default": 0, "help": "look up only the first ids"},
    "--dry-run": {**_FLAG_KWARGS, "help": "only count the ids"},
    "--no-recursive": {**_FLAG_KWARGS, "help": "leave out subfolders"},
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    "--where": {"default": "true", "help": "SQL condition on the rows"},
    "--display-headers": {
        **_FLAG_KWARGS,
        "help": "print the overview's Chinese headers",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


class UsageError(Exception):
    """Raised for an invalid combination of command-line arguments."""


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _get_target_warehouse(warehouse: Warehouse, args: Namespace) -> Warehouse:
    if not args.target:
        raise UsageError("publishing needs --target")
    target_cls = DisplayHeaderTarget if args.display_target else Warehouse
    return target_cls(warehouse.spark, args.target, args.keep_versions or KEEP_VERSIONS)


def _load_thresholds(args: Namespace) -> dict[str, float]:
    return args.thresholds() if args.thresholds else {}


def _get_gate_options(args: Namespace) -> QualityCheckOptions:
    return QualityCheckOptions(
        args.sources or SOURCES, not args.no_freshness_check, not args.no_drift_check
    )


def _get_stored_mart(warehouse: Warehouse) -> StoredMart:
    return StoredMart(warehouse, rebuild.load_parameters(warehouse))


_GATE_OPTIONS = (
    "--date",
    "--sources",
    "--no-freshness-check",
    "--no-drift-check",
    "--with-contacts",
)
_DAILY_OPTIONS = (
    "--inbox",
    "--skip-download",
    "--no-publish",
    "--incremental",
    "--require-core-sources",
)


@_register_command(
    "daily",
    *_GATE_OPTIONS,
    *_DAILY_OPTIONS,
    "--newest-only",
    "--no-phone-sync",
    "--thresholds",
)
def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Load a day's exports, label all users, run quality checks and publish."""
    if not (args.inbox or args.skip_download):
        raise UsageError("give --inbox or --skip-download")
    options = DailyOptions(
        sources=args.sources or SOURCES,
        skip_download=args.skip_download,
        newest_only=args.newest_only,
        no_publish=args.no_publish,
        incremental=args.incremental,
        require_core_sources=args.require_core_sources,
        sync_phones=not args.no_phone_sync,
        publish_contacts=args.with_contacts,
        checks=_get_gate_options(args),
        thresholds=_load_thresholds(args),
    )
    files = (
        None
        if args.skip_download
        else with_export_metadata(read_folder(warehouse.spark, args.inbox), args.date)
    )
    run_daily(
        warehouse,
        None if args.no_publish else _get_target_warehouse(warehouse, args),
        files,
        args.date,
        options,
    )


_SLICE_OPTIONS = ("--sources", "--core-sources", "--thresholds")


@_register_command(
    "realtime",
    "folder",
    *_SLICE_OPTIONS,
    "--once",
    "--force-publish",
    "--no-phone-sync",
)
def _realtime(warehouse: Warehouse, args: Namespace) -> None:
    """Watch a folder for half-hourly slices and keep today's labels up to date."""
    target = (
        _get_target_warehouse(warehouse, args)
        if args.target or args.force_publish
        else None
    )
    refresh_schedule = Schedule(
        every=None if args.once else Schedule.every,
        force_publish=args.force_publish,
        sources=args.sources or SOURCES,
        core_sources=args.core_sources or (),
        thresholds=args.thresholds,
        sync_phones=not args.no_phone_sync,
    )
    refresh_from_exports(
        warehouse,
        target,
        with_export_metadata(watch_folder(warehouse.spark, args.folder)),
        refresh_schedule,
    )


@_register_command("admit-slices", "folder", *_SLICE_OPTIONS, "--since", "--once")
def _ingest_slices(warehouse: Warehouse, args: Namespace) -> None:
    """Stream a folder of Parquet base tables, ingesting each half hour's slices once all its core exports arrive."""
    policy = AdmissionPolicy(
        sources=args.sources or SOURCES,
        core_sources=args.core_sources or CORE_SOURCES,
        thresholds=args.thresholds or AdmissionPolicy.thresholds,
        since=args.since,
    )
    feed = TableFolder(warehouse.spark, args.folder)
    streams = {
        name: feed.stream(name)
        for name in (LEDGER, *(source.raw_table for source in policy.sources))
    }
    Schedule(every=None if args.once else Schedule.every).repeat(
        partial(admit_arrivals, warehouse, streams, policy)
    )


@_register_command(
    "scheduled", "job", "folder", *_SLICE_OPTIONS, "--at", "--force-publish"
)
def _scheduled(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new rows from a folder of Parquet base tables and run the half-hourly, nightly or replay job."""
    feed = TableFolder(warehouse.spark, args.folder)
    now = args.at or business_now()
    thresholds = _load_thresholds(args) or SHIPPED_THRESHOLDS
    job_args = (
        args.sources or SOURCES,
        args.force_publish,
        thresholds,
        args.core_sources or (),
    )
    schedule.run_scheduled(
        warehouse,
        _get_target_warehouse(warehouse, args),
        feed,
        args.job,
        now,
        *job_args,
    )


@_register_command(
    "reconcile-feed",
    "folder",
    "--sources",
    "--at",
    "--start",
    "--date",
    "--fetch-missing",
    "--rows",
)
def _reconcile_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile raw tables with their feed (all load dates unless --start is given); fail if mismatches remain."""
    feed = TableFolder(warehouse.spark, args.folder)
    sources = args.sources or SOURCES
    load_dates = date_range(args.start, args.date) if args.start else None
    with scratch(warehouse.spark) as materialize_temp:
        audit = audit_feed(
            warehouse,
            feed,
            args.at or business_now(),
            sources,
            load_dates,
            materialize_temp,
        )
        audit.report().filter("NOT agrees").orderBy("source_name", "dt").show(args.rows)
        unresolved = audit.findings
        if args.fetch_missing:
            fetch_missing(warehouse, feed, audit, sources)
            unresolved = unresolved.filter("finding != 'missing'")
        if count := unresolved.count():
            raise FeedMismatchError(f"{count} rows differ from {args.folder}")


@_register_command("replay", "folder", "--date", "--days", "--sources", "--thresholds")
def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Load re-exports of past days, rebuild once and publish."""
    files = with_export_metadata(read_folder(warehouse.spark, args.folder), args.date)
    replay_args = (
        args.days,
        args.sources or corrections.REPLAY_SOURCES,
        _load_thresholds(args),
    )
    corrections.replay_exports(
        warehouse,
        _get_target_warehouse(warehouse, args),
        files,
        args.date,
        business_now(),
        *replay_args,
    )


@_register_command("bootstrap", "folder", "--date")
def _bootstrap(warehouse: Warehouse, args: Namespace) -> None:
    """Load historical exports and build the fact and profile tables."""
    history.bootstrap(
        warehouse,
        with_export_metadata(read_folder(warehouse.spark, args.folder), args.date),
        business_now(),
    )


@_register_command("load", "--inbox", "--start", "--date", "--sources")
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Append the exports for a range of load dates to the raw tables, from an inbox or from the archive."""
    load_dates = date_range(args.start or args.date, args.date)
    sources = args.sources or SOURCES
    now = business_now()
    if args.inbox:
        files = with_export_metadata(
            read_folder(warehouse.spark, args.inbox), args.date
        )
        archive_exports(
            warehouse, files.filter(is_in_dates("dt", load_dates)), now, sources
        )
    with scratch(warehouse.spark) as materialize_temp:
        ingest.load_days(
            warehouse, load_dates, now, sources, materialize_temp
        ).items.groupBy("source_name", "outcome").count().show()


@_register_command("adopt", "folder")
def _register_base_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Register a folder of Parquet base tables in place, without copying the data."""
    folder = TableFolder(warehouse.spark, args.folder)
    ingest.adopt_tables(
        warehouse,
        folder,
        [name for name in SCHEMAS if folder.has(name) and not warehouse.has(name)],
    )


@_register_command("user-backfill", "folder", "--start", "--date")
def _user_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load a re-export of users and update their tables; with --start, the ledger records the registration range."""
    files = with_export_metadata(read_folder(warehouse.spark, args.folder), args.date)
    now = business_now()
    if args.start:
        files = tag_with_export_request(
            files, *get_backfill_windows(args.start, args.date)
        )
    with scratch(warehouse.spark) as materialize_temp:
        increment = ingest.load_days(
            warehouse,
            archive_exports(warehouse, files, now, [USER]),
            now,
            [USER],
            materialize_temp,
        ).increment
    if USER in increment.rows:
        corrections.backfill_users(warehouse, increment.rows[USER], args.date).groupBy(
            "outcome"
        ).count().show()
    else:
        update_facts(warehouse, [USER])


@_register_command("rebuild", "--date")
def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild all derived tables from the raw tables using the stored thresholds."""
    rebuild.rebuild_mart(warehouse)
    rebuild.relabel(warehouse, args.date, rebuild.load_parameters(warehouse))


@_register_command("backtest", "dates", "--publish")
def _backtest(warehouse: Warehouse, args: Namespace) -> None:
    """Write the overview as of past dates without modifying the live tables."""
    history.backtest(
        warehouse,
        _get_stored_mart(warehouse),
        args.dates,
        _get_target_warehouse(warehouse, args) if args.publish else None,
    )


@_register_command("backfill", "--start", "--date")
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the snapshot history for a date range."""
    history.backfill_snapshots(
        warehouse, _get_stored_mart(warehouse), args.start or args.date, args.date
    )


@_register_command(
    "catch-up", "--date", "--sources", "--no-freshness-check", "--no-drift-check"
)
def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Process the days missed since the last successful nightly run."""
    completed_days = history.catch_up(
        warehouse,
        _get_target_warehouse(warehouse, args),
        args.date,
        _get_gate_options(args),
        nightly_only=True,
    )
    log.info("completed %d days", len(completed_days))


@_register_command("publish", *_GATE_OPTIONS)
def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Run quality checks on the stored tables and publish them."""
    publish(
        warehouse,
        _get_target_warehouse(warehouse, args),
        args.date,
        _get_gate_options(args),
        args.with_contacts,
    )


@_register_command("set-thresholds", "settings")
def _set_thresholds(warehouse: Warehouse, args: Namespace) -> None:
    """Change label parameters until the next nightly run sets its own; see daily --thresholds."""
    rebuild.set_thresholds(warehouse, business_now(), dict(args.settings))


@_register_command(
    "sync-phones", "--date", "--mode", "--include-masked", "--limit", "--dry-run"
)
def _sync_phones(warehouse: Warehouse, args: Namespace) -> None:
    """Look up phone numbers for users who have none in a day's exports."""
    sync_args = args.mode, args.include_masked, args.limit, args.dry_run
    contacts.sync_missing_phones(warehouse, args.date, business_now(), *sync_args)


@_register_command("import-contacts", "folder", "--no-recursive", "--rows")
def _import_contacts(warehouse: Warehouse, args: Namespace) -> None:
    """Import a folder of contact lists."""
    files = read_folder(warehouse.spark, args.folder)
    report = contacts.import_contact_lists(
        warehouse, files, business_now(), not args.no_recursive
    )
    report.orderBy("file_path").show(args.rows, truncate=False)


@_register_command("merge-legacy-contacts")
def _merge_legacy_contacts(warehouse: Warehouse, _: Namespace) -> None:
    """Merge the legacy contacts into the live contacts table."""
    contacts.merge_legacy_contacts(warehouse, business_now())


@_register_command("bulk-import", "folder", "--rows")
def _bulk_import(warehouse: Warehouse, args: Namespace) -> None:
    """Load each subfolder's CSV files as one typed table."""
    bulk_import(warehouse, read_folder(warehouse.spark, args.folder)).show(
        args.rows, truncate=False
    )


@_register_command("runs", "--rows")
def _list_runs(warehouse: Warehouse, args: Namespace) -> None:
    """Print the most recent runs."""
    get_recent_runs(refresh_run_ledger(warehouse), args.rows).show(
        args.rows, truncate=False
    )


@_register_command("show", "table", "--where", "--rows", "--display-headers")
def _show(warehouse: Warehouse, args: Namespace) -> None:
    """Print rows of a table."""
    table = (
        _VIEWS[args.table](warehouse)
        if args.table in _VIEWS
        else warehouse.read(args.table)
    )
    filtered = table.filter(args.where)
    (with_display_headers(filtered) if args.display_headers else filtered).show(
        args.rows, truncate=False
    )


@_register_command("label-distribution", "--start", "--date", "--rows")
def _show_label_distribution(warehouse: Warehouse, args: Namespace) -> None:
    """Print user counts per label value from the stored snapshots in a date range."""
    counts = states.label_distribution(
        read_snapshot_history(warehouse, date_range(args.start or args.date, args.date))
    )
    counts.orderBy("as_of_date", "label_name", "label_value").show(
        args.rows, truncate=False
    )


@_register_command("state-changes", "day", "--date", "--rows")
def _show_state_changes(warehouse: Warehouse, args: Namespace) -> None:
    """Print users whose churn state changed between the stored snapshots for an earlier day and --date."""
    changes = states.state_changes(
        read_snapshot_history(warehouse, [args.day, args.date]), args.day, args.date
    )
    changes.orderBy("user_id").show(args.rows, truncate=False)


@_register_command("restatements", "subject", "version", "--where", "--rows")
def _show_restatements(warehouse: Warehouse, args: Namespace) -> None:
    """Print the users, orders or profile metrics that have changed since an earlier warehouse version."""
    if args.version not in (
        retained_versions := warehouse.versions()[-KEEP_WORKING_VERSIONS:]
    ):
        raise UsageError(f"choose one of the kept versions {retained_versions}")
    with scratch(warehouse.spark) as materialize_temp:
        diff_functions = {
            "users": partial(restated_users, keep=materialize_temp),
            "orders": restated_orders,
            "profile": restated_profile,
        }
        changes = diff_functions[args.subject](
            open_version(warehouse, args.version), warehouse
        )
        changes.filter(args.where).show(args.rows, truncate=False)


@_register_command("archive-raw", "day", "--sources")
def _archive_raw(warehouse: Warehouse, args: Namespace) -> None:
    """Move raw rows with a load date before the given day to cold storage, unless a fact depends on them."""
    cold_storage.archive_raw_history(warehouse, args.day, args.sources or SOURCES)


@_register_command("restore-raw", "day", "--sources")
def _restore_raw(warehouse: Warehouse, args: Namespace) -> None:
    """Restore the archived raw rows for the month containing the given day."""
    cold_storage.restore_month(warehouse, args.day, args.sources or SOURCES)


@_register_command("repair-loads")
def _repair_loads(warehouse: Warehouse, _: Namespace) -> None:
    """Quarantine duplicate loads and correct the ledger; then use "show files_to_reload" to list missing files."""
    with scratch(warehouse.spark) as materialize_temp:
        audit = repair.repair_loads(warehouse, business_now(), materialize_temp)
        audit.groupBy("source_name", "finding").count().orderBy(
            "source_name", "finding"
        ).show(100)


@_register_command("compact")
def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Compact the small folders created by frequent loads."""
    log.info("compacted %s", compact(warehouse) or "nothing")


@_register_command("leftovers")
def _list_orphan_paths(warehouse: Warehouse, args: Namespace) -> None:
    """Print warehouse and target paths that no retained version references, each under its own retention limit."""
    target_orphans = (
        _get_target_warehouse(warehouse, args).leftovers(args.keep_versions)
        if args.target
        else []
    )
    for path in [*warehouse.leftovers(), *target_orphans]:
        print(path)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stakeline", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument("--target", help="folder that versions are published to")
    parser.add_argument(
        "--keep-versions",
        type=_parse_positive_int,
        help=f"published versions to keep ({KEEP_VERSIONS})",
    )
    parser.add_argument(
        "--display-target",
        action="store_true",
        help="publish under Chinese headers from now on",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, date=yesterday())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on missing input, a failed quality gate or repeated conflicts with concurrent jobs."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stakeline").setLevel(logging.INFO)
    try:
        args.run(
            Warehouse(build_session(), args.warehouse, KEEP_WORKING_VERSIONS), args
        )
    except UsageError as error:
        parser.error(str(error))
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        log.error("%s", error.getMessageParameters()["errorMessage"])
        return 1
    return 0
