"""Historical jobs: initial load, backtests, snapshot backfills and catch-up after an outage."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.clock import Clock, business_now, date_range
from stakeline.functions.dates import date_literal
from stakeline.operators.gates import ERROR
from stakeline.operators.labels import with_labels
from stakeline.operators.overview import build_overview_table
from stakeline.operators.runs import get_pending_dates
from stakeline.plans.archiving import MANIFESTS, archive_exports
from stakeline.plans.ingest import load_days
from stakeline.plans.mart import Mart, StoredMart
from stakeline.plans.publish import (
    ALL_CHECKS,
    QualityCheckOptions,
    run_daily_checks,
    check_days,
    enforce_checks,
    write_version,
)
from stakeline.plans.rebuild import (
    rebuild_mart,
    relabel,
    load_parameters,
    write_snapshots,
)
from stakeline.plans.run_log import RunProgress, recorded_run, refresh_run_ledger
from stakeline.runtime import scratch
from stakeline.sources.tables import OVERVIEW, PROFILE
from stakeline.sources.warehouse import Warehouse

BACKTEST_TABLE = "backtest_overview"

# Number of days computed and committed per batch; an interrupted range resumes at a batch boundary.
DAYS_PER_PASS = 62


def _batch_days(days: Sequence[date]) -> Iterator[Sequence[date]]:
    return (
        days[start : start + DAYS_PER_PASS]
        for start in range(0, len(days), DAYS_PER_PASS)
    )


def bootstrap(warehouse: Warehouse, files: DataFrame, now: datetime) -> DataFrame:
    """Load historical exports, each under its own date, and return the daily profile. Does not compute labels."""
    with scratch(warehouse.spark) as materializer:
        load_days(
            warehouse, archive_exports(warehouse, files, now), now, keep=materializer
        )
    rebuild_mart(warehouse)
    return warehouse.read(PROFILE)


def backtest(
    warehouse: Warehouse,
    mart: Mart,
    dates: Collection[date],
    target: Warehouse | None = None,
) -> DataFrame:
    """Write and return the overview for past dates, computed from current facts, without modifying the live tables.

    If ``target`` is given, publish the latest date, provided it passes the quality checks.
    """
    warehouse.replace_days(BACKTEST_TABLE, mart.overview(dates), "as_of_date", dates)
    if target is not None:
        latest_df = warehouse.read(BACKTEST_TABLE, [max(dates)])
        enforce_checks(run_daily_checks(mart, latest_df, max(dates)).collect())
        write_version(warehouse, target, latest_df)
    return warehouse.read(BACKTEST_TABLE, dates)


def backfill_snapshots(
    warehouse: Warehouse, mart: Mart, start_date: date, end_date: date
) -> None:
    """Overwrite the snapshots from ``start_date`` through ``end_date``. Any part of the range is safe to rerun."""
    for days in _batch_days(date_range(start_date, end_date)):
        write_snapshots(warehouse, mart.overview(days, registered_only=True), days)


def _process_days(
    warehouse: Warehouse,
    target: Warehouse,
    days: Sequence[date],
    options: QualityCheckOptions,
    run: RunProgress,
) -> None:
    """Label and validate ``days`` as a batch. Store and publish those before the first failure, then raise for it."""
    with scratch(warehouse.spark) as materializer:
        with run.step("check"):
            mart = StoredMart(warehouse, load_parameters(warehouse))
            features_df = materializer(mart.features(days))
            overview_df = build_overview_table(
                with_labels(features_df, mart.parameters)
            )
            checks = check_days(
                mart,
                overview_df.withColumn("run_date", col("as_of_date")),
                days,
                options,
            ).collect()
        failed_days = [
            check.run_date
            for check in checks
            if check.severity == ERROR and not check.passed
        ]

        if valid_days := [
            day for day in days if day < min(failed_days, default=date.max)
        ]:
            snapshot_step = partial(write_snapshots, warehouse, overview_df, valid_days)
            latest_df = features_df.filter(
                col("as_of_date") == date_literal(valid_days[-1])
            )
            label_step = partial(
                relabel,
                warehouse,
                valid_days[-1],
                mart.parameters,
                snapshot=False,
                features=latest_df,
            )
            run.commit(warehouse, label=label_step, snapshot=snapshot_step)
            with run.step("publish"):
                write_version(warehouse, target, warehouse.read(OVERVIEW))
            run.completed.update(valid_days)

    with run.step("check"):
        enforce_checks(checks)


def catch_up(
    warehouse: Warehouse,
    target: Warehouse,
    through: date,
    options: QualityCheckOptions = ALL_CHECKS,
    clock: Clock = business_now,
    nightly_only: bool = False,
) -> list[date]:
    """Process every day after the last successful run, up to ``through``, and return those days.

    Loads any archived exports for those days that are not yet loaded, and rebuilds the facts once. If a day fails its
    quality checks, it and all later days stay pending. With ``nightly_only``, refresh and replay runs do not count
    as completing a day.
    """
    runs_df = refresh_run_ledger(warehouse).filter(
        "run_mode = 'daily'" if nightly_only else "true"
    )
    pending_days = sorted(
        day for (day,) in get_pending_dates(runs_df, through).collect()
    )
    for days in _batch_days(pending_days):
        with recorded_run(
            warehouse, days, "daily", {"catch_up_through": through}, clock
        ) as run:
            if days[0] == pending_days[0]:
                if warehouse.has(MANIFESTS):
                    with run.step("load"), scratch(warehouse.spark) as materializer:
                        load_days(warehouse, pending_days, clock(), keep=materializer)
                with run.step("rebuild"):
                    rebuild_mart(warehouse)
            _process_days(warehouse, target, days, options, run)
    return pending_days
