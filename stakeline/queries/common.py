"""Default reporting dates and data access helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from stakeline.plans.ingest import adopt_tables
from stakeline.plans.mart import Mart
from stakeline.plans.rebuild import get_current_mart
from stakeline.runtime import shared_folder
from stakeline.sources.layouts import SOURCES
from stakeline.sources.tables import LEDGER, TableFolder
from stakeline.sources.warehouse import KEEP_WORKING_VERSIONS, Warehouse

FIRST_LOAD = date(2026, 2, 1)
FIRST_SNAPSHOT = date(2026, 2, 2)
# The latest day with two weeks of subsequent data, so that labels and models can be evaluated.
HELD_OUT_DAY = date(2026, 3, 14)
# The last fully loaded day, and the following day, whose exports are pending ingestion.
AS_OF = date(2026, 3, 28)
TODAY = date(2026, 3, 29)
# The start of TODAY, before its slices, the nightly load for AS_OF and the weekly replay arrive.
MIDNIGHT = datetime(2026, 3, 29)
# When the nightly job for TODAY runs.
NOW = datetime(2026, 3, 30, 2)

LOADED_TABLES = (*(source.raw_table for source in SOURCES), LEDGER)


def open_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Open a lazy mart over a warehouse with its stored label parameters, or over base tables with the defaults."""
    warehouse = Warehouse(spark, data_dir)
    return (
        get_current_mart(warehouse)
        if warehouse.version
        else Mart(TableFolder(spark, data_dir))
    )


def new_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> Warehouse:
    """Create an isolated warehouse for a query, seeded with the given tables from ``data_dir``."""
    warehouse = Warehouse(
        spark, shared_folder(spark, "warehouse"), KEEP_WORKING_VERSIONS
    )
    adopt_tables(warehouse, TableFolder(spark, data_dir), tables)
    return warehouse


def new_target(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse to publish to."""
    return Warehouse(spark, shared_folder(spark, "published"))
