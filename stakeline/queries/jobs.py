"""Queries that run the scheduled jobs, using a data folder as the initial state."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from stakeline.functions.money import exact_sum
from stakeline.operators import runs
from stakeline.operators.contacts import LIVE_STORE
from stakeline.operators.joins import lookup
from stakeline.operators.labels import LABELS
from stakeline.operators.overview import RECHARGE_TOTALS, with_plain_headers
from stakeline.plans import cold_storage, corrections, history, repair, schedule
from stakeline.plans.contacts import stored_contacts
from stakeline.plans.daily import DailyOptions, run_daily
from stakeline.plans.feed import take_arrivals
from stakeline.plans.ingest import adopt_tables
from stakeline.plans.mart import Mart, StoredMart
from stakeline.plans.publish import (
    DisplayHeaderTarget,
    PublicationBlockedError,
    run_daily_checks,
    publish,
)
from stakeline.plans.rebuild import rebuild_mart, relabel, write_snapshots
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.queries.common import (
    AS_OF,
    FIRST_SNAPSHOT,
    LOADED_TABLES,
    NOW,
    TODAY,
    new_target,
    new_warehouse,
    open_mart,
)
from stakeline.reports.hindsight import compare_replay_overviews
from stakeline.reports.users import TRACKED_ATTRIBUTES
from stakeline.runtime import (
    literal_table,
    materialize,
    run_together,
    shared_folder,
    union_all,
)
from stakeline.sources import tables
from stakeline.sources.layouts import BONUS, SOURCES, USER, Source
from stakeline.sources.tables import (
    OVERVIEW,
    RUN_EVENTS,
    RUN_LEDGER,
    SNAPSHOTS,
    TableFolder,
    empty_table,
)
from stakeline.sources.warehouse import Warehouse
from stakeline.vocabulary import HEALTHY

DAY_BEFORE = AS_OF - timedelta(days=1)
BACKTEST_DATES = tuple(AS_OF - timedelta(weeks=weeks) for weeks in (4, 3, 2, 1))
REPLAY_STARTED = datetime(2026, 3, 29, 2, 10)
# Earliest load date that a replay can still correct.
LIVE_FROM = corrections.get_replay_days(AS_OF)[0]
NIGHT_SCHEDULE = (
    (time(0, 5), "realtime"),
    (time(1, 5), "daily"),
    (time(1, 35), "realtime"),
    (time(2, 20), "replay"),
    (time(2, 35), "realtime"),
)

_SNAPSHOT_LABELS = (
    "as_of_date",
    "user_id",
    "b_gap",
    "r_gap",
    *LABELS,
    *RECHARGE_TOTALS,
)


def _build_warehouse(spark: SparkSession, data_dir: str, as_of: date) -> Warehouse:
    warehouse = new_warehouse(spark, data_dir, LOADED_TABLES)
    rebuild_mart(warehouse)
    relabel(warehouse, as_of, snapshot=False)
    return warehouse


def user_overview(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rebuild all derived tables and return the overview: attributes, labels, features and totals per user."""
    return _build_warehouse(spark, data_dir, as_of).read(OVERVIEW)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    dt: date = TODAY,
    options: DailyOptions = DailyOptions(),
) -> DataFrame:
    """Run the nightly job on the pending exports and return the published overview."""
    input_tables = [
        *LOADED_TABLES,
        tables.CONTACTS,
        tables.PHONE_DIRECTORY,
        tables.THRESHOLDS,
    ]
    files_df = TableFolder(spark, data_dir).read(tables.EXPORT_FILES)
    return run_daily(
        new_warehouse(spark, data_dir, input_tables),
        new_target(spark),
        files_df,
        dt,
        options,
        lambda: NOW,
    )


def weekly_replay(
    spark: SparkSession,
    data_dir: str,
    end: date = AS_OF,
    days: int = corrections.REPLAY_DAYS,
    sources: Sequence[Source] = corrections.REPLAY_SOURCES,
    started: datetime = REPLAY_STARTED,
) -> DataFrame:
    """Rerun the replay that began at ``started`` and compare each user's labels and totals before and after."""
    folder = TableFolder(spark, data_dir)
    start = corrections.get_replay_days(end, days)[0]
    replay_filter = f"dt BETWEEN DATE '{start}' AND DATE '{end}' AND ingested_at >= TIMESTAMP_NTZ '{started}'"
    warehouse = new_warehouse(spark, data_dir, LOADED_TABLES)
    target = new_target(spark)
    adopt_tables(
        warehouse,
        folder,
        [source.raw_table for source in sources],
        f"NOT ({replay_filter})",
    )

    facts_before = Mart(warehouse).facts(sources)
    rows_by_source = {
        source: folder.read(source.raw_table).filter(replay_filter)
        for source in sources
    }
    corrections.replay_rows(warehouse, target, rows_by_source, end, days, sources)
    mart_before = Mart(
        warehouse, known_facts=StoredMart(warehouse).facts(SOURCES) | facts_before
    )
    return compare_replay_overviews(target.read(OVERVIEW), mart_before.overview([end]))


def user_full_backfill(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Reload the full user re-export and report which accounts were inserted or updated."""
    mart = open_mart(spark, data_dir)
    backfill_files_df = mart.ledger().filter(
        f"source_name = '{USER.name}' AND task_variant = 'user_reg_backfill'"
    )
    join_keys = ["dt", "file_hash"]
    join_backfill_files = partial(
        lookup, mart.raw(USER), backfill_files_df.select(*join_keys), join_keys
    )
    warehouse = new_warehouse(spark, data_dir)
    warehouse.append(USER.raw_table, join_backfill_files("left_anti"), "dt")
    users_df = corrections.backfill_users(
        warehouse, join_backfill_files("left_semi"), run_date
    )
    return users_df.select(
        "user_id",
        "outcome",
        "row_id",
        "register_time",
        "last_login_time",
        *TRACKED_ATTRIBUTES,
    )


def backtest_overview(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKTEST_DATES
) -> DataFrame:
    """Recompute the overview for past dates from the current facts."""
    return history.backtest(
        new_warehouse(spark, data_dir), open_mart(spark, data_dir), dates
    )


def backfill_snapshots(
    spark: SparkSession, data_dir: str, first: date = FIRST_SNAPSHOT, last: date = AS_OF
) -> DataFrame:
    """Backfill the snapshots for a date range and return their recency gaps, labels and totals."""
    warehouse = new_warehouse(spark, data_dir)
    history.backfill_snapshots(warehouse, open_mart(spark, data_dir), first, last)
    return warehouse.read(SNAPSHOTS).select(*_SNAPSHOT_LABELS)


def backfill_from_last_success(
    spark: SparkSession, data_dir: str, through: date = AS_OF
) -> DataFrame:
    """Backfill the days since the last successful run and return their snapshots' recency gaps, labels and totals."""
    warehouse = new_warehouse(spark, data_dir, [*LOADED_TABLES, RUN_EVENTS])
    if history.catch_up(warehouse, new_target(spark), through, clock=lambda: NOW):
        return warehouse.read(SNAPSHOTS).select(*_SNAPSHOT_LABELS)
    return Mart(warehouse).overview([through]).select(*_SNAPSHOT_LABELS).filter("false")


def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (DAY_BEFORE, AS_OF, AS_OF),
) -> DataFrame:
    """Write each day's snapshot in order and return the history. A repeated day overwrites its earlier snapshot."""
    warehouse = new_warehouse(spark, data_dir)
    overviews_df = materialize(open_mart(spark, data_dir).overview(days))
    for day in days:
        write_snapshots(warehouse, overviews_df, [day])
    return warehouse.read(SNAPSHOTS)


def publish_gates(
    spark: SparkSession, data_dir: str, run_date: date = AS_OF
) -> DataFrame:
    """Rebuild the stored tables and return each pre-publish check with its observed value."""
    warehouse = _build_warehouse(spark, data_dir, run_date)
    return run_daily_checks(
        StoredMart(warehouse), warehouse.read(OVERVIEW), run_date
    ).drop("run_date")


def _get_published_stats(spark: SparkSession, root: str) -> tuple:
    """Return the overview date and the overview row, snapshot row and retained version counts visible to readers."""
    reader = Warehouse(spark, root)
    if not reader.has(OVERVIEW):
        return None, 0, 0, 0
    overview_df = with_plain_headers(reader.read(OVERVIEW))
    visible_date, overview_rows = overview_df.agg(
        F.max("as_of_date"), F.count("*")
    ).first()
    return (
        visible_date,
        overview_rows,
        reader.read(SNAPSHOTS).count(),
        len(reader.versions()),
    )


def publish_version(
    spark: SparkSession,
    data_dir: str,
    attempts: Sequence[tuple[date, date]] = (
        (DAY_BEFORE, DAY_BEFORE),
        (AS_OF, AS_OF),
        (TODAY, AS_OF),
    ),
) -> DataFrame:
    """Try to publish each ``(overview date, run date)`` pair in order and report the published state after each."""
    warehouse = new_warehouse(spark, data_dir, LOADED_TABLES)
    target = new_target(spark)
    rebuild_mart(warehouse)
    results = []
    for attempt, (as_of, run_date) in enumerate(attempts, start=1):
        relabel(warehouse, as_of)
        try:
            publish(warehouse, target, run_date)
            published = True
        except PublicationBlockedError:
            published = False
        results.append((attempt, published, *_get_published_stats(spark, target.root)))
    schema = """attempt int, published boolean, visible_date date,
                overview_rows bigint, snapshot_rows bigint, versions_kept int"""
    return literal_table(spark, results, schema)


def _collect_run_stats(
    warehouse: Warehouse, target: Warehouse, start_watermarks: dict[str, str]
) -> tuple:
    spark = warehouse.spark
    appended_df = union_all(
        warehouse.appended_since(table, watermark).select("row_id")
        for table, watermark in start_watermarks.items()
    )
    healthy_count = count_if(col("state_4") == HEALTHY)
    recharge_amount = exact_sum("total_recharge_amount").cast("double")
    totals_df = warehouse.read(OVERVIEW).agg(healthy_count, recharge_amount)
    actions = [
        appended_df.count,
        stored_contacts(warehouse).count,
        totals_df.first,
        partial(_get_published_stats, spark, target.root),
    ]
    rows_added, contact_rows, overview_totals, (visible_date, _, snapshot_rows, _) = (
        run_together(spark, actions)
    )
    return rows_added, contact_rows, *overview_totals, visible_date, snapshot_rows


def scheduled_night(
    spark: SparkSession,
    data_dir: str,
    day: date = TODAY,
    night: Sequence[tuple[time, str]] = NIGHT_SCHEDULE,
) -> DataFrame:
    """Run the nightly jobs in order on one warehouse and report the stored and published state after each."""
    feed = TableFolder(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, [tables.PHONE_DIRECTORY])
    adopt_tables(warehouse, feed, [tables.CONTACTS], f"store_name = '{LIVE_STORE}'")
    take_arrivals(warehouse, feed, datetime.combine(day, time.min), SOURCES)
    target = DisplayHeaderTarget(spark, shared_folder(spark, "published"))
    results = []
    for run_no, (start_time, mode) in enumerate(night, start=1):
        now = datetime.combine(day, start_time)
        watermarks = {
            source.raw_table: warehouse.mark(source.raw_table) for source in SOURCES
        }
        # A blocked publication is recorded in the run ledger and does not stop the schedule.
        with suppress(PublicationBlockedError):
            schedule.run_scheduled(warehouse, target, feed, mode, now)
        results.append(
            (
                run_no,
                schedule.as_of_date(mode, now),
                *_collect_run_stats(warehouse, target, watermarks),
            )
        )
    schema = """run_no int, as_of_date date, rows_added bigint, contact_rows bigint, healthy_users bigint,
                recharge_amount double, visible_date date, snapshot_rows bigint"""
    return literal_table(spark, results, schema)


def archive_raw_history(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LIVE_FROM,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Move old raw rows that no fact depends on to cold storage and return every row's storage tier."""
    warehouse = new_warehouse(spark, data_dir, LOADED_TABLES)
    cold_storage.archive_raw_history(warehouse, cutoff, sources)
    return cold_storage.get_row_tiers(warehouse)


def repair_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicate loads, correct the ledger and rebuild, then report each file's issues and final state."""
    warehouse = new_warehouse(spark, data_dir, LOADED_TABLES)
    claims_before_df = Mart(warehouse).fact(BONUS)
    return repair.build_repair_report(
        warehouse, repair.repair_loads(warehouse, NOW), claims_before_df
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the run ledger: one row per started run, with its outcome and details."""
    return refresh_run_ledger(new_warehouse(spark, data_dir, [RUN_EVENTS]))


def recent_runs(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most recent runs with their outcome and duration."""
    events_df = TableFolder(spark, data_dir).read(RUN_EVENTS)
    return runs.get_recent_runs(
        runs.compute_run_changes(empty_table(spark, RUN_LEDGER), events_df), count
    )
