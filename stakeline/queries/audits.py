"""Audit queries for loads and their derived tables."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakeline.clock import date_range
from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators import gates
from stakeline.operators.profile import build_daily_profile, select_measure_columns
from stakeline.plans.feed import take_arrivals
from stakeline.plans.feed_audit import audit_feed
from stakeline.queries.common import (
    AS_OF,
    FIRST_LOAD,
    MIDNIGHT,
    TODAY,
    new_warehouse,
    open_mart,
)
from stakeline.reports import loads, totals
from stakeline.runtime import materialize, run_together
from stakeline.sources.layouts import ACTIVITY_SOURCES, ORDER_SOURCES, SOURCES, USER
from stakeline.sources.tables import PROFILE, TableFolder


def reconcile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily profile and reconcile it with the facts, per source and business date."""
    mart = open_mart(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir)
    materialize_tasks = [
        partial(materialize, select_measure_columns(mart.fact(source), source))
        for source in ACTIVITY_SOURCES
    ]
    facts = dict(zip(ACTIVITY_SOURCES, run_together(spark, materialize_tasks)))
    stored_profile = warehouse.replace(PROFILE, build_daily_profile(facts), "biz_date")
    return cast_decimals_to_double(loads.reconcile_profile(facts, stored_profile))


def reconcile_platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and periods that need a replay because deposits or withdrawals do not match the platform totals."""
    mart = open_mart(spark, data_dir)
    return cast_decimals_to_double(
        totals.reconcile_platform_totals(mart.raw(USER), mart.facts(ORDER_SOURCES))
    )


def reconcile_feed(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = MIDNIGHT,
    now: datetime = datetime.combine(TODAY, time(2, 35)),
) -> DataFrame:
    """Ingest ``data_dir`` as a feed up to ``last_run``, then report data missing at ``now`` per source and load date."""
    feed = TableFolder(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir)
    take_arrivals(warehouse, feed, last_run, SOURCES)
    return audit_feed(warehouse, feed, now, SOURCES).report()


def unsummed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each amount column that cannot be summed because they are unparseable or out of range."""
    return totals.invalid_amounts(open_mart(spark, data_dir).staged)


def status_drift(
    spark: SparkSession, data_dir: str, first: date = FIRST_LOAD, last: date = AS_OF
) -> DataFrame:
    """Report, per day, whether the overlapping exports contained status changes for recent orders."""
    mart = open_mart(spark, data_dir)
    return gates.status_drift(
        {source: mart.staged(source) for source in ORDER_SOURCES},
        date_range(first, last),
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources delivered files for each load date and which are missing."""
    return loads.source_coverage(open_mart(spark, data_dir).ledger())


def audit_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-numeric user IDs, duplicate IDs, and distinct IDs that collide when cast to numbers."""
    return loads.audit_user_ids(open_mart(spark, data_dir).staged(USER))


def staging_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by staging outcome, per source and load date."""
    mart = open_mart(spark, data_dir)
    return loads.staging_row_counts(mart.raw, mart.fact)


def load_summary(spark: SparkSession, data_dir: str, dt: date = AS_OF) -> DataFrame:
    """Return a one-row summary of a day's run: overview size and date, login updates and order status changes."""
    mart = open_mart(spark, data_dir)
    return loads.load_summary(mart.overview([dt]), mart.staged, dt)


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that were loaded twice, loaded without a ledger entry, or recorded without rows."""
    mart = open_mart(spark, data_dir)
    return loads.lineage_audit(mart.raw, mart.ledger())


def late_correction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days until an order's current status is first loaded, for sizing overlap and replay windows."""
    return loads.late_correction_lag(open_mart(spark, data_dir).staged)
