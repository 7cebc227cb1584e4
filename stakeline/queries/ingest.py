"""Queries for ingesting export files into raw tables."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakeline.functions.dates import date_literal
from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators import export_windows as windows
from stakeline.plans import archiving, history, ingest
from stakeline.plans.bulk_import import bulk_import
from stakeline.queries.common import (
    FIRST_SNAPSHOT,
    LOADED_TABLES,
    NOW,
    new_warehouse,
    open_mart,
)
from stakeline.sources import exports
from stakeline.sources.layouts import SOURCES
from stakeline.sources.tables import EXPORT_FILES, TableFolder

HISTORY_PACK = "history/"


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(EXPORT_FILES)


def discover_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivered CSV file to a source by header or file name, and identify each source's latest file."""
    return exports.discover_exports(_read_export_files(spark, data_dir))


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all recognised exports, conformed to their source's schema."""
    return exports.read_export_records(_read_export_files(spark, data_dir))


def archive_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the delivered exports and return their manifest entries."""
    warehouse = new_warehouse(spark, data_dir)
    archiving.archive_exports(warehouse, _read_export_files(spark, data_dir), NOW)
    return archiving.read_manifests(warehouse).select(*exports.ITEM_COLUMNS)


def load_raw_exports(
    spark: SparkSession, data_dir: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Load the exports for a load date range into the existing raw tables and report each file's outcome."""
    warehouse = new_warehouse(spark, data_dir, LOADED_TABLES)
    files_df = _read_export_files(spark, data_dir).filter(
        col("dt").between(date_literal(first), date_literal(last))
    )
    load_dates = archiving.archive_exports(warehouse, files_df, NOW)
    return ingest.build_load_report(
        warehouse, ingest.load_days(warehouse, load_dates, NOW), load_dates
    )


def history_bootstrap(
    spark: SparkSession, data_dir: str, pack: str = HISTORY_PACK
) -> DataFrame:
    """Load the history pack into an empty warehouse and return its daily user profile."""
    files_df = _read_export_files(spark, data_dir).filter(
        col("file_path").startswith(pack)
    )
    return cast_decimals_to_double(
        history.bootstrap(new_warehouse(spark, data_dir), files_df, NOW)
    )


def bulk_import_by_name(
    spark: SparkSession, data_dir: str, pack: str = HISTORY_PACK
) -> DataFrame:
    """Load each folder of the history pack as a typed table and return a summary of the columns."""
    return bulk_import(
        new_warehouse(spark, data_dir), _read_export_files(spark, data_dir), pack
    )


def extract_windows(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 3, 22),
    slice_end: time = time(21),
    registered_from: date = FIRST_SNAPSHOT,
) -> DataFrame:
    """Return the records in each export window for ``day`` in the daily, replay, realtime and backfill modes."""
    all_windows = [
        *windows.get_daily_windows(day, weekly_full=True),
        *windows.get_replay_windows(day),
        *windows.get_realtime_windows(datetime.combine(day, slice_end)),
        *windows.get_backfill_windows(registered_from, day),
    ]
    return windows.extract_windows(
        open_mart(spark, data_dir).facts(SOURCES), all_windows
    )
