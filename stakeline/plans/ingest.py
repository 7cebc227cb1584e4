"""Ingest archived exports and external rows into the raw tables exactly once."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_add

from stakeline.functions.dates import is_in_dates, timestamp_literal
from stakeline.functions.expressions import to_aliased_columns
from stakeline.operators.id_sets import find_days_with_id_conflicts
from stakeline.operators.joins import lookup
from stakeline.operators.ranking import with_running_totals
from stakeline.plans.archiving import read_manifests
from stakeline.runtime import Materializer, materialize, run_together, union_all
from stakeline.sources.archive import read_archived_blocks
from stakeline.sources.exports import cell_expressions, parse_data_records
from stakeline.sources.layouts import (
    SOURCES,
    Source,
    get_source_names,
    get_sources_by_name,
)
from stakeline.sources.tables import LEDGER, LINEAGE_COLUMNS, TableFolder
from stakeline.sources.warehouse import MAX_DAYS_PER_TASK, Warehouse

FILE_KEY = ["dt", "source_name", "file_hash"]

_TASK_BYTES = (2**20, 256 * 2**20)
_MIN_FILE_ROWS = 1000
_HIGH_WATER_MARKS_KEY = "load_marks"
_RAW_TABLES = [source.raw_table for source in SOURCES]


@dataclass(frozen=True)
class Increment:
    """A batch of raw rows per source, including ``row_id`` and lineage columns, with optional ledger entries."""

    rows: Mapping[Source, DataFrame]
    ledger: DataFrame | None = None


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: each manifest item with its ``outcome`` and ``rows_added``, and the appended increment."""

    items: DataFrame
    increment: Increment


def _record_external_rows(warehouse: Warehouse) -> None:
    """Invalidate the cached high-water marks, since rows with externally assigned ids may exceed them."""
    warehouse.notes.pop(_HIGH_WATER_MARKS_KEY, None)


def adopt_tables(
    warehouse: Warehouse,
    folder: TableFolder,
    table_names: Iterable[str],
    where: str = "true",
) -> None:
    """Attach existing base tables to the warehouse without copying data, optionally filtered by ``where``."""
    with warehouse.transaction():
        for name in table_names:
            warehouse.attach(
                name, folder.path(name), "dt" if name in _RAW_TABLES else None, where
            )
        _record_external_rows(warehouse)


def plan_load(items: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Set each item's ``outcome``: ``known`` (in the ledger), ``repeat`` (duplicates an earlier item) or ``loaded``."""
    item_key = [*FILE_KEY, "source_path"]
    first_df = items.groupBy(*FILE_KEY).agg(
        F.min("source_path").alias("source_path"), lit(True).alias("is_first")
    )
    flagged_df = lookup(
        items, ledger_df.selectExpr(*FILE_KEY, "true AS is_known"), FILE_KEY, "left"
    )
    outcome = (
        "CASE WHEN is_known THEN 'known' WHEN is_first THEN 'loaded' ELSE 'repeat' END"
    )
    return flagged_df.join(first_df, item_key, "left").selectExpr(
        *items.columns,
        f"{outcome} AS outcome",
        f"IF({outcome} = 'loaded', row_count, 0) AS rows_added",
    )


def _get_high_water_marks(warehouse: Warehouse) -> tuple[int, datetime]:
    """Return the maximum row id and load time. Loads cache these in metadata; only external rows force a rescan."""
    if cached := warehouse.notes.get(_HIGH_WATER_MARKS_KEY):
        return cached["row_id"], datetime.fromisoformat(cached["load_time"])
    offloaded_tables = [
        name
        for source in SOURCES
        for name in (source.cold_table, source.quarantine_table)
    ]
    tables = filter(warehouse.has, [*_RAW_TABLES, *offloaded_tables])
    dfs = [warehouse.read(name).select("row_id", "ingested_at") for name in tables]
    dfs.append(
        warehouse.read(LEDGER).selectExpr(
            "0L AS row_id", "greatest(created_at, inserted_at) AS ingested_at"
        )
    )
    row_id, load_time = (
        union_all(dfs).agg(F.max("row_id"), F.max("ingested_at")).first()
    )
    return row_id or 0, load_time or datetime.min


def _read_archived(warehouse: Warehouse, files: DataFrame, volume: Row) -> DataFrame:
    """Read records from archived files by byte range, deriving the task count from their ``size`` and ``blocks``."""
    min_bytes, max_bytes = _TASK_BYTES
    task_bytes = min(
        max(volume.size / warehouse.spark.sparkContext.defaultParallelism, min_bytes),
        max_bytes,
    )
    num_tasks = min(math.ceil(volume.size / task_bytes), volume.blocks)
    return parse_data_records(read_archived_blocks(files, warehouse.root, num_tasks))


def _append_rows(
    warehouse: Warehouse,
    source: Source,
    loaded: DataFrame,
    volume: Row,
    last_row_id: int,
    start: datetime,
) -> DataFrame:
    files_df = loaded.filter(col("source_name") == source.name).select(
        *("archived_path", "file_size", "blocks", "lacks_date", "dt", "file_hash"),
        col("filename").alias("source_file"),
        F.expr(f"{last_row_id} + rows_so_far - rows_added AS row_id_before"),
        timestamp_add("MICROSECOND", "item_no", timestamp_literal(start)).alias(
            "ingested_at"
        ),
    )
    field_exprs = (
        f"{expr} AS {field.name}"
        for expr, field in zip(cell_expressions(source), source.fields)
    )
    records_df = _read_archived(warehouse, files_df, volume)
    raw_df = records_df.selectExpr(
        "row_id_before + record_no AS row_id", *field_exprs, *LINEAGE_COLUMNS
    )
    return warehouse.append(source.raw_table, raw_df, "dt")


def _append_ledger_entries(
    warehouse: Warehouse, loaded: DataFrame, start: datetime
) -> DataFrame:
    inserted_at = timestamp_add("MICROSECOND", "item_no", timestamp_literal(start))
    entries_df = loaded.withColumns(
        {"created_at": timestamp_literal(start), "inserted_at": inserted_at}
    )
    return warehouse.append(LEDGER, entries_df.select(*warehouse.read(LEDGER).columns))


def load_items(
    warehouse: Warehouse,
    items: DataFrame,
    now: datetime,
    keep: Materializer = materialize,
) -> LoadResult:
    """Load the archived files that are not yet in the ledger.

    New rows get a higher ``row_id`` and ``ingested_at`` than all existing rows, even if the clock is behind, and are
    ordered by load date, path and record. Rows and ledger entries are committed atomically, so a restart cannot lose
    or duplicate a file.
    """
    spark = warehouse.spark
    cumsums = {"item_no": "1", "rows_so_far": "rows_added"}

    def build_numbered_plan() -> DataFrame:
        outcomes_df = plan_load(items, warehouse.read(LEDGER))
        return keep(
            with_running_totals(outcomes_df, ["dt", "source_path"], cumsums, keep)
        )

    plan_df, (last_row_id, last_load_time) = run_together(
        spark, [build_numbered_plan, partial(_get_high_water_marks, warehouse)]
    )
    loaded = plan_df.filter("outcome = 'loaded'")
    agg_exprs = {
        "size": "sum(file_size)",
        "blocks": "sum(size(blocks))",
        **{name: f"max({name})" for name in cumsums},
    }
    volumes = {
        row.source_name: row
        for row in loaded.groupBy("source_name")
        .agg(*to_aliased_columns(agg_exprs))
        .collect()
    }
    if not volumes:
        return LoadResult(plan_df, Increment({}))

    start = max(now, last_load_time + timedelta(seconds=1))
    end = start + timedelta(
        microseconds=max(volume.item_no for volume in volumes.values())
    )
    sources = get_sources_by_name(volumes)
    appends = [
        partial(
            _append_rows,
            warehouse,
            source,
            loaded,
            volumes[source.name],
            last_row_id,
            start,
        )
        for source in sources
    ]
    with warehouse.transaction():
        *raw_dfs, entries_df = run_together(
            spark, [*appends, partial(_append_ledger_entries, warehouse, loaded, start)]
        )
        warehouse.notes[_HIGH_WATER_MARKS_KEY] = {
            "row_id": last_row_id
            + max(volume.rows_so_far for volume in volumes.values()),
            "load_time": end.isoformat(),
        }
    return LoadResult(plan_df, Increment(dict(zip(sources, raw_dfs)), entries_df))


def load_days(
    warehouse: Warehouse,
    days: Sequence[date],
    now: datetime,
    sources: Sequence[Source] = SOURCES,
    keep: Materializer = materialize,
) -> LoadResult:
    """Load the files listed in the manifests for ``days``."""
    items_df = read_manifests(warehouse, days).filter(
        col("source_name").isin(get_source_names(sources))
    )
    return warehouse.commit(partial(load_items, warehouse, items_df, now, keep))


def build_load_report(
    warehouse: Warehouse, load: LoadResult, days: Sequence[date]
) -> DataFrame:
    """Return each item's outcome with its file's current row count in the raw table."""
    stored_df = union_all(
        warehouse.read(source.raw_table, days).selectExpr(
            "dt", f"'{source.name}' AS source_name", "file_hash"
        )
        for source in SOURCES
    )
    return load.items.join(
        stored_df.groupBy(*FILE_KEY).count(), FILE_KEY, "left"
    ).selectExpr(
        "source_path",
        *FILE_KEY,
        "outcome",
        "rows_added",
        "coalesce(count, 0) AS raw_rows",
    )


def read_known_rows(
    warehouse: Warehouse, source: Source, days: Collection[date] | None = None
) -> DataFrame:
    """Read a source's raw rows from the live, cold archive and quarantine tables.

    If ``days`` is given, read only the partitions for those load dates. Cold archive partitions span whole months.
    """
    months = None if days is None else {day.replace(day=1) for day in days if day}
    offloaded_tables = {source.cold_table: months, source.quarantine_table: days}
    tables = {source.raw_table: days} | {
        name: dates for name, dates in offloaded_tables.items() if warehouse.has(name)
    }
    return union_all(warehouse.read(name, dates) for name, dates in tables.items())


def _collect_partition_stats(rows: DataFrame) -> list[Row]:
    """Collect the row count, output file count without repartitioning and maximum Spark partition id per load date."""
    task_counts_df = (
        rows.select("dt", spark_partition_id().alias("task"))
        .groupBy("dt", "task")
        .count()
    )
    agg_exprs = {"rows": "sum(count)", "files": "count(*)", "last_task": "max(task)"}
    return task_counts_df.groupBy("dt").agg(*to_aliased_columns(agg_exprs)).collect()


def _needs_repartition(stats: Sequence[Row]) -> bool:
    """Return whether rows must be repartitioned by day to avoid writing too many files or undersized files."""
    num_files = sum(day.files for day in stats)
    num_tasks = max((day.last_task + 1 for day in stats), default=0)
    return num_files > min(
        MAX_DAYS_PER_TASK * (num_tasks + len(stats)),
        sum(day.rows for day in stats) / _MIN_FILE_ROWS,
    )


def append_delivery(
    warehouse: Warehouse,
    source: Source,
    rows: DataFrame,
    days: Iterable[date] | None = None,
) -> None:
    """Append rows with preassigned ``row_id`` and lineage columns, skipping those already in the warehouse.

    Only the delivery's load dates are scanned; pass them as ``days`` if they are known. Ids are compared first, so
    full rows are anti-joined and deduplicated only for load dates with id conflicts.
    """
    if days is not None:
        days = set(days)
        rows = rows.filter(is_in_dates("dt", days))
    partition_stats = _collect_partition_stats(rows)
    if days := days or {day.dt for day in partition_stats}:
        existing_ids_df = read_known_rows(warehouse, source, days).select("row_id")
        if conflict_days := find_days_with_id_conflicts(rows, existing_ids_df, days):
            needs_dedup = is_in_dates("dt", conflict_days)
            deduped_df = (
                rows.filter(needs_dedup)
                .join(existing_ids_df, "row_id", "left_anti")
                .dropDuplicates(["row_id"])
            )
            rows = deduped_df.unionByName(rows.filter(~needs_dedup))
        rebalance = len(conflict_days) > MAX_DAYS_PER_TASK or _needs_repartition(
            partition_stats
        )
        with warehouse.transaction():
            warehouse.append(source.raw_table, rows, "dt", rebalance)
            _record_external_rows(warehouse)


def append_ledger(warehouse: Warehouse, entries: DataFrame) -> None:
    """Append entries for files that are not yet in the ledger."""
    ledger_df = warehouse.read(LEDGER)
    new_entries_df = entries.join(ledger_df, FILE_KEY, "left_anti")
    if not new_entries_df.isEmpty():
        with warehouse.transaction():
            warehouse.append(
                LEDGER,
                new_entries_df.dropDuplicates(FILE_KEY).select(*ledger_df.columns),
            )
            _record_external_rows(warehouse)


def append_increment(warehouse: Warehouse, increment: Increment) -> None:
    """Append an increment to the raw tables and ledger in a single transaction, skipping existing records."""
    appends = [
        partial(append_delivery, warehouse, source, df)
        for source, df in increment.rows.items()
    ]
    if increment.ledger is not None:
        appends.append(partial(append_ledger, warehouse, increment.ledger))
    with warehouse.transaction():
        run_together(warehouse.spark, appends)
