"""Jobs that ingest re-exported records: the weekly replay and the full user backfill."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from stakeline.clock import make_offset_clock, date_range
from stakeline.functions.dates import is_in_dates
from stakeline.operators.gates import check_login_freshness
from stakeline.plans.archiving import archive_exports
from stakeline.plans.deliveries import get_delivery_status
from stakeline.plans.incremental import update_facts, update_mart
from stakeline.plans.ingest import append_delivery, load_days
from stakeline.plans.mart import StoredMart
from stakeline.plans.publish import ERROR_CHECKS, publish
from stakeline.plans.rebuild import relabel, set_thresholds, load_parameters
from stakeline.plans.run_log import recorded_run
from stakeline.runtime import run_together, scratch
from stakeline.sources.layouts import RECHARGE, USER, WITHDRAW, Source, get_source_names
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLAY_DAYS = 35
# Bets and bonuses are settled within a day, whereas these sources can change for weeks.
REPLAY_SOURCES = (USER, RECHARGE, WITHDRAW)


def get_replay_days(end_date: date, num_days: int = REPLAY_DAYS) -> list[date]:
    return date_range(end_date - timedelta(days=num_days - 1), end_date)


def republish(warehouse: Warehouse, target: Warehouse, as_of: date) -> None:
    """Update the derived tables once from the corrected raw tables, then publish.

    Only the corrected sources and days are read. No snapshot is written, which preserves point-in-time history.
    """
    warehouse.commit(partial(update_mart, warehouse))
    warehouse.commit(
        lambda: relabel(warehouse, as_of, load_parameters(warehouse), snapshot=False)
    )
    publish(warehouse, target, as_of, ERROR_CHECKS)


def replay_exports(
    warehouse: Warehouse,
    target: Warehouse,
    files: DataFrame,
    end_date: date,
    now: datetime,
    num_days: int = REPLAY_DAYS,
    sources: Sequence[Source] = REPLAY_SOURCES,
    thresholds: Mapping[str, float] | None = None,
) -> None:
    """Load the re-exported CSV files for the ``num_days`` load dates ending on ``end_date``, then :func:`republish`.

    The run is recorded in the run ledger. Any given ``thresholds`` are upserted first; labels use the stored thresholds.
    """
    config = {"sources": get_source_names(sources), "days": num_days}
    with recorded_run(
        warehouse, [end_date], "replay", config, make_offset_clock(now)
    ) as run, scratch(warehouse.spark) as keep:
        with run.step("archive"):
            load_dates = archive_exports(
                warehouse,
                files.filter(is_in_dates("dt", get_replay_days(end_date, num_days))),
                now,
                sources,
            )
        with run.step("load"):
            run.details = get_delivery_status(
                load_days(warehouse, load_dates, now, sources, keep).items, sources
            )
        run.commit(
            warehouse,
            thresholds=(
                partial(set_thresholds, warehouse, now, thresholds)
                if thresholds
                else None
            ),
        )
        with run.step("republish"):
            republish(warehouse, target, end_date)


def replay_rows(
    warehouse: Warehouse,
    target: Warehouse,
    delivery: Mapping[Source, DataFrame],
    end_date: date,
    num_days: int = REPLAY_DAYS,
    sources: Sequence[Source] = REPLAY_SOURCES,
) -> None:
    """Replay raw rows that already have row ids and lineage, as :func:`replay_exports` does for CSV files."""
    load_dates = get_replay_days(end_date, num_days)
    delivered_sources = [source for source in sources if source in delivery]
    append_tasks = [
        partial(append_delivery, warehouse, source, delivery[source], load_dates)
        for source in delivered_sources
    ]
    warehouse.commit(partial(run_together, warehouse.spark, append_tasks))
    republish(warehouse, target, end_date)


def backfill_users(
    warehouse: Warehouse, delivery: DataFrame, run_date: date
) -> DataFrame:
    """Append re-exported raw user rows, update the user tables and return each user with a backfill ``outcome``.

    The outcome is ``untouched`` if none of the user's rows are in the delivery, ``added`` if all of them are,
    ``replaced`` if a delivered version is now the current one, and ``kept`` otherwise.
    """
    warehouse.commit(partial(append_delivery, warehouse, USER, delivery))
    warehouse.commit(partial(update_facts, warehouse, [USER]))
    users = StoredMart(warehouse).users()
    freshness = check_login_freshness(users, [run_date]).first()
    log.log(
        logging.INFO if freshness.passed else logging.WARNING,
        "newest login is %s days old",
        freshness.observed,
    )

    delivered_ids = delivery.selectExpr("row_id", "true AS delivered")
    version_counts = (
        StoredMart(warehouse)
        .staged(USER)
        .join(delivered_ids, "row_id", "left")
        .groupBy("user_id")
        .agg(
            count("delivered").alias("delivered_versions"), count("*").alias("versions")
        )
    )
    outcome_expr = """CASE WHEN delivered_versions = 0 THEN 'untouched' WHEN delivered_versions = versions THEN 'added'
                      WHEN delivered THEN 'replaced' ELSE 'kept' END AS outcome"""
    return (
        users.join(delivered_ids, "row_id", "left")
        .join(version_counts, "user_id")
        .selectExpr(*users.columns, outcome_expr)
    )
