"""Streaming queries that replay a data directory's tables in micro-batches until all rows are processed."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakeline.functions.dates import timestamp_literal
from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators.export_windows import SLICE_MINUTES
from stakeline.operators.slices import build_run_report
from stakeline.plans.admission import SLICE_RUNS_TABLE, AdmissionPolicy
from stakeline.plans.contacts import read_phone_book_with_outcomes
from stakeline.queries.common import (
    LOADED_TABLES,
    NOW,
    TODAY,
    new_target,
    new_warehouse,
)
from stakeline.sources.layouts import BET, BONUS, RECHARGE, USER
from stakeline.sources.tables import (
    CONTACTS,
    EXPORT_FILES,
    LEDGER,
    PHONE_DIRECTORY,
    STATE,
    TableFolder,
)
from stakeline.streaming import exports, facts, phones, slices
from stakeline.streaming.batches import REPLAY_BATCHES, replay_table, replay_tables
from stakeline.streaming.realtime import Schedule, refresh_from_tables

FIRST_SLICE_RUN = datetime(2026, 3, 24, 0, 30)
LAST_SLICE_RUN = datetime(2026, 3, 29, 3)


def realtime_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Merge and relabel micro-batches at simulated 30-minute intervals and return the state table."""
    warehouse = new_warehouse(spark, data_dir)
    batch_times = (
        datetime.combine(today, time(1)) + timedelta(minutes=minutes)
        for minutes in count(0, SLICE_MINUTES)
    )
    schedule = Schedule(every=None, as_of=today, clock=lambda: next(batch_times))
    streams = replay_tables(TableFolder(spark, data_dir), LOADED_TABLES, batches)
    refresh_from_tables(warehouse, new_target(spark), streams, schedule)
    return warehouse.read(STATE)


def stream_slice_runs(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_SLICE_RUN,
    last: datetime = LAST_SLICE_RUN,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Admit slices and report core export completeness, coverage and stored row counts per 30-minute run."""
    warehouse = new_warehouse(spark, data_dir)
    streams = replay_tables(TableFolder(spark, data_dir), LOADED_TABLES, batches)
    slices.admit_arrivals(
        warehouse, streams, AdmissionPolicy(since=first), clock=lambda: last
    )
    return build_run_report(
        warehouse.read(SLICE_RUNS_TABLE).filter(
            col("run_time").between(timestamp_literal(first), timestamp_literal(last))
        )
    )


def stream_export_load(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Load exports as they arrive, and count the files, rows and users per load date and source."""
    warehouse = new_warehouse(spark, data_dir, [LEDGER])
    files = replay_table(TableFolder(spark, data_dir), EXPORT_FILES, batches)
    exports.stream_export_load(warehouse, files, clock=lambda: NOW).awaitTermination()
    return exports.arrival_summary(warehouse)


def stream_recharge_facts(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the current state of each deposit order from a stream with late and out-of-order versions."""
    warehouse = new_warehouse(spark, data_dir)
    versions = replay_table(TableFolder(spark, data_dir), RECHARGE.raw_table, batches)
    facts.stream_facts(warehouse, RECHARGE, versions).awaitTermination()
    return warehouse.read(RECHARGE.fact_table)


def stream_bet_totals(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return each user's daily betting totals, updated incrementally from overlapping slices."""
    warehouse = new_warehouse(spark, data_dir)
    versions = replay_table(TableFolder(spark, data_dir), BET.raw_table, batches)
    facts.stream_bet_totals(warehouse, versions).awaitTermination()
    return cast_decimals_to_double(warehouse.read(facts.BET_TOTALS))


def stream_bonus_totals(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return daily totals per bonus type, updated as higher-priority files supersede earlier ones."""
    warehouse = new_warehouse(spark, data_dir)
    streams = replay_tables(
        TableFolder(spark, data_dir), [BONUS.raw_table, LEDGER], batches
    )
    facts.stream_bonus_totals(
        warehouse, streams[BONUS.raw_table], streams[LEDGER]
    ).awaitTermination()
    return cast_decimals_to_double(warehouse.read(facts.BONUS_TOTALS))


def stream_payment_windows(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return each payment channel's pending rate per 30-minute window, updated as late statuses arrive."""
    warehouse = new_warehouse(spark, data_dir)
    versions = replay_table(TableFolder(spark, data_dir), RECHARGE.raw_table, batches)
    facts.stream_payment_windows(warehouse, versions).awaitTermination()
    return warehouse.read(facts.PAYMENT_WINDOWS).drop("biz_date")


def stream_phone_sync(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Look up users with a missing phone number in any 30-minute slice and return the updated phone book."""
    warehouse = new_warehouse(spark, data_dir, [LEDGER, PHONE_DIRECTORY, CONTACTS])
    versions = replay_table(TableFolder(spark, data_dir), USER.raw_table, batches)
    phones.stream_phone_sync(warehouse, versions, clock=lambda: NOW).awaitTermination()
    return read_phone_book_with_outcomes(warehouse, phones.net_changes(warehouse))
