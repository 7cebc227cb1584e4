"""Repair loads that ran twice or failed between writing their rows and their ledger entry.

This package's own loads are atomic and cannot fail this way, but external loads into adopted or feed tables can.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from stakeline.functions.dates import timestamp_literal
from stakeline.operators.joins import lookup
from stakeline.plans.cold_storage import restore_month
from stakeline.plans.incremental import update_mart
from stakeline.plans.ingest import FILE_KEY
from stakeline.plans.mart import StoredMart
from stakeline.reports.loads import audit_files
from stakeline.runtime import (
    Materializer,
    distinct_days,
    materialize,
    run_together,
    union_all,
)
from stakeline.sources.exports import ARCHIVE_FOLDER
from stakeline.sources.layouts import BONUS, SOURCES, Source, get_sources_by_name
from stakeline.sources.tables import LEDGER, empty_table
from stakeline.sources.warehouse import Warehouse

WITHDRAWN = "withdrawn_ledger_entries"

_NEEDS_REPAIR = "finding != 'ok' OR ledger_rows IS NULL"


def repair_loads(
    warehouse: Warehouse, now: datetime, keep: Materializer = materialize
) -> DataFrame:
    """Reconcile the raw tables with the ledger and return each file's pre-repair :func:`audit_files` row.

    For each file, keep the load with the most rows, preferring the latest on ties, and move the other loads in full to
    ``quarantined_raw_<source>``. Every file with rows gets a ledger entry with its actual row count. Entries whose rows
    are missing are withdrawn so their files can be reloaded. These changes are committed atomically with the resulting
    fact and profile updates, and attached files are never modified. Nothing is written if no repair is needed.
    """

    def repair() -> DataFrame:
        audit = keep(
            audit_files(
                partial(_read_live_and_archived_rows, warehouse), warehouse.read(LEDGER)
            )
        )
        if source_names := [
            name
            for (name,) in audit.filter(_NEEDS_REPAIR)
            .select("source_name")
            .distinct()
            .collect()
        ]:
            _restore_archived_rows(warehouse, get_sources_by_name(source_names))
            quarantine_tasks = [
                partial(_quarantine_duplicate_loads, warehouse, source, audit)
                for source in get_sources_by_name(source_names)
            ]
            run_together(
                warehouse.spark,
                [*quarantine_tasks, partial(_correct_ledger, warehouse, audit, now)],
            )
        update_mart(warehouse)
        return audit

    return warehouse.commit(repair)


def files_to_reload(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries withdrawn by repairs, with ``withdrawn_at``, for files not yet reloaded."""
    if not warehouse.has(WITHDRAWN):
        return empty_table(warehouse.spark, LEDGER).withColumn(
            "withdrawn_at", lit(None).cast("timestamp_ntz")
        )
    return warehouse.read(WITHDRAWN).join(warehouse.read(LEDGER), FILE_KEY, "left_anti")


def build_repair_report(
    warehouse: Warehouse, audit: DataFrame, claims_before: DataFrame
) -> DataFrame:
    """Return each audited file's ``finding`` with its post-repair row counts and its claim counts before and after."""

    def count_rows_per_file(
        df: DataFrame, source: Source, count_column: str
    ) -> DataFrame:
        return df.groupBy(lit(source.name).alias("source_name"), "dt", "file_hash").agg(
            count("*").alias(count_column)
        )

    count_specs = [
        *(
            (warehouse.read(source.raw_table), source, "rows_kept")
            for source in SOURCES
        ),
        *(
            (warehouse.read(source.quarantine_table), source, "rows_quarantined")
            for source in SOURCES
            if warehouse.has(source.quarantine_table)
        ),
        (claims_before, BONUS, "claims_before"),
        (StoredMart(warehouse).fact(BONUS), BONUS, "claims_after"),
    ]
    ledger_counts = warehouse.read(LEDGER).selectExpr(
        *FILE_KEY, "row_count AS ledger_rows"
    )
    findings = audit.selectExpr(*FILE_KEY, "finding", "0L AS rows_quarantined")
    metrics = union_all(
        [findings, ledger_counts, *(count_rows_per_file(*spec) for spec in count_specs)]
    )
    by_file = metrics.groupBy("source_name", "dt", "file_hash").agg(
        *(
            F.max(name).alias(name)
            for name in ("finding", "rows_kept", "rows_quarantined", "ledger_rows")
        ),
        *(F.max(name).alias(name) for name in ("claims_before", "claims_after")),
    )
    return by_file.filter("finding IS NOT NULL").fillna(
        0, ["rows_kept", "claims_before", "claims_after"]
    )


def _read_live_and_archived_rows(warehouse: Warehouse, source: Source) -> DataFrame:
    archived = (
        [warehouse.read(source.cold_table)] if warehouse.has(source.cold_table) else []
    )
    return union_all([warehouse.read(source.raw_table), *archived])


def _restore_archived_rows(warehouse: Warehouse, sources: tuple[Source, ...]) -> None:
    """Restore archived rows, which may be needed again once a superseding row or competing file is removed."""
    for month in sorted(
        {
            month
            for source in sources
            for month in warehouse.day_folders(source.cold_table)
        }
    ):
        restore_month(warehouse, month, sources)


def _quarantine_duplicate_loads(
    warehouse: Warehouse, source: Source, audit: DataFrame
) -> None:
    """Move duplicate loads to the quarantine table, reading and rewriting only the affected load date partitions."""
    duplicate_files = audit.filter(
        f"source_name = '{source.name}' AND load_count > 1"
    ).select("dt", "file_hash", "main_load")
    if days := distinct_days(duplicate_files, "dt"):
        raw = warehouse.read(source.raw_table, days)
        joined = lookup(
            raw, duplicate_files, ["dt", "file_hash"], "left", no_larger_than=audit
        )
        is_duplicate = expr("(ingested_at != main_load) <=> true")
        warehouse.append(
            source.quarantine_table,
            joined.filter(is_duplicate).select(*raw.columns),
            "dt",
            rebalance=True,
        )
        warehouse.replace_days(
            source.raw_table,
            joined.filter(~is_duplicate).select(*raw.columns),
            "dt",
            days,
        )


def _correct_ledger(warehouse: Warehouse, audit: DataFrame, now: datetime) -> None:
    ledger = warehouse.read(LEDGER)
    audited_ledger = ledger.join(
        audit.select(*FILE_KEY, "finding", "main_rows"), FILE_KEY, "left"
    )
    is_withdrawn = col("finding").eqNullSafe("no_rows")
    updated_entries = audited_ledger.filter(~is_withdrawn).withColumn(
        "row_count", coalesce("main_rows", "row_count")
    )
    new_entries = audit.filter("finding = 'no_ledger_entry'").selectExpr(
        *FILE_KEY,
        "source_file AS filename",
        f"{ARCHIVE_FOLDER} || '/' || source_file AS archived_path",
        "main_rows AS row_count",
        "main_load AS inserted_at",
    )
    withdrawn_entries = audited_ledger.filter(is_withdrawn).select(
        *ledger.columns, timestamp_literal(now).alias("withdrawn_at")
    )
    warehouse.append(WITHDRAWN, withdrawn_entries)
    warehouse.replace(
        LEDGER, union_all([updated_entries, new_entries]).select(*ledger.columns)
    )
