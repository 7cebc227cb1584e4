"""Admit half-hourly slices to the raw tables per run, once the run has all of its core exports.

Loading bets without the deposits of the same half hour would make every player look as if they had stopped paying. Rows
and ledger entries may arrive late or out of order, so they stay pending until their run is complete.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, lit, when

from stakeline.functions.dates import timestamp_literal
from stakeline.operators.joins import lookup
from stakeline.operators.merge import upsert
from stakeline.operators.runs import SUCCESS
from stakeline.operators.slices import (
    RUN_INTERVAL,
    to_run_events,
    evaluate_runs,
    floor_to_run_time,
    with_run_times,
)
from stakeline.parameters import SHIPPED_THRESHOLDS
from stakeline.plans.ingest import FILE_KEY, Increment, append_delivery, append_ledger
from stakeline.plans.rebuild import set_thresholds
from stakeline.plans.run_log import append_events
from stakeline.runtime import (
    Materializer,
    distinct_days,
    literal_table,
    run_together,
    scratch,
    union_all,
)
from stakeline.sources.layouts import CORE_SOURCES, SOURCES, Source, get_source_names
from stakeline.sources.tables import LEDGER, empty_table
from stakeline.sources.warehouse import Warehouse

# Every ledger entry received, whether or not it was admitted.
OFFERED_FILES_TABLE = "offered_files"
SLICE_RUNS_TABLE = "slice_runs"

_RUN_WATERMARK_KEY = "slice_runs_judged_through"


@dataclass(frozen=True, kw_only=True)
class AdmissionPolicy:
    """Configuration for which slices are accepted and when a run is complete.

    - ``core_sources`` that are also in ``sources`` must deliver all their variants.
    - ``thresholds`` returns label parameters to upsert. It is called on every load, so it can read a hand-edited file.
    - ``since`` is the time from which slices are expected. It defaults to when admission first ran.
    """

    sources: tuple[Source, ...] = SOURCES
    core_sources: tuple[Source, ...] = CORE_SOURCES
    thresholds: Callable[[], Mapping[str, float]] = SHIPPED_THRESHOLDS.copy
    since: datetime | None = None


def pending_table_name(source: Source) -> str:
    """Return the name of the table for rows whose run has not succeeded yet or whose ledger entry has not arrived."""
    return f"held_{source.raw_table}"


def admit_slices(
    warehouse: Warehouse,
    arrived: Increment,
    now: datetime,
    admission: AdmissionPolicy = AdmissionPolicy(),
) -> None:
    """Evaluate the runs affected by ``arrived`` and any elapsed half-hour intervals, and load the complete runs.

    Rows from non-slice files are skipped. All writes share one commit, and repeated deliveries are deduplicated.
    """
    spark = warehouse.spark
    sources = admission.sources
    with warehouse.transaction(), scratch(spark) as keep:
        upsert_thresholds = partial(
            set_thresholds, warehouse, now, admission.thresholds()
        )
        new_entries, _ = run_together(
            spark,
            [
                partial(_register_new_entries, warehouse, arrived.ledger),
                upsert_thresholds,
            ],
        )
        offered_files = with_run_times(warehouse.read(OFFERED_FILES_TABLE), sources)
        elapsed_run_times = _get_elapsed_run_times(
            warehouse, admission.since or now, now
        )
        runs = keep(
            evaluate_runs(
                offered_files, elapsed_run_times, sources, admission.core_sources
            )
        )
        files = keep(
            offered_files.join(
                runs.select("run_time", "run_status"), "run_time", "left"
            )
        )

        admitted_files = files.filter(col("run_status") == SUCCESS).join(
            warehouse.read(LEDGER), FILE_KEY, "left_anti"
        )
        decided_days = distinct_days(
            admitted_files.select("dt").union(new_entries.select("dt")), "dt"
        )
        routing_tasks = [
            partial(
                _route_rows,
                warehouse,
                source,
                arrived.rows.get(source),
                files,
                decided_days,
            )
            for source in sources
        ]
        _, *row_counts = run_together(
            spark, [partial(append_ledger, warehouse, admitted_files), *routing_tasks]
        )
        rows_added = (
            union_all(row_counts)
            .join(files, FILE_KEY)
            .select("run_time", "rows_loaded")
        )
        config = {
            "sources": get_source_names(sources),
            "core_sources": get_source_names(admission.core_sources),
        }
        _record_runs(warehouse, runs, rows_added, now, config, keep)


def _register_new_entries(warehouse: Warehouse, entries: DataFrame | None) -> DataFrame:
    """Append unseen ledger entries to the offered files table and return them."""
    empty_ledger = empty_table(warehouse.spark, LEDGER)
    known_entries = (
        warehouse.read(OFFERED_FILES_TABLE)
        if warehouse.has(OFFERED_FILES_TABLE)
        else empty_ledger
    )
    new_entries = (
        (entries or empty_ledger)
        .join(known_entries, FILE_KEY, "left_anti")
        .dropDuplicates(FILE_KEY)
        .select(*empty_ledger.columns)
    )
    return (
        empty_ledger
        if warehouse.has(OFFERED_FILES_TABLE) and new_entries.isEmpty()
        else warehouse.append(OFFERED_FILES_TABLE, new_entries)
    )


def _get_elapsed_run_times(
    warehouse: Warehouse, since: datetime, now: datetime
) -> DataFrame:
    """Return the run times since the watermark and advance it, so that runs with no files are also recorded."""
    watermark = warehouse.notes.get(_RUN_WATERMARK_KEY)
    start = (
        datetime.fromisoformat(watermark) + RUN_INTERVAL
        if watermark
        else floor_to_run_time(since)
    )
    if run_times := [
        start + i * RUN_INTERVAL for i in range((now - start) // RUN_INTERVAL + 1)
    ]:
        warehouse.notes[_RUN_WATERMARK_KEY] = run_times[-1].isoformat()
    return literal_table(warehouse.spark, zip(run_times), "run_time timestamp_ntz")


def _route_rows(
    warehouse: Warehouse,
    source: Source,
    rows: DataFrame | None,
    files: DataFrame,
    decided_days: Collection[date],
) -> DataFrame:
    """Admit, defer or skip a source's new and pending rows, and return ``rows_loaded`` per file.

    Pending rows are read only for load dates that have new rows or newly registered or admitted files.
    """
    pending_table = pending_table_name(source)
    append_marker = warehouse.mark(source.raw_table)
    rows = rows or empty_table(warehouse.spark, source.raw_table)
    if days := distinct_days(rows, "dt") | (
        warehouse.day_folders(pending_table).keys() & decided_days
    ):
        candidates = (
            rows.unionByName(warehouse.read(pending_table, days))
            if warehouse.has(pending_table)
            else rows
        )
        route_expr = f"CASE WHEN run_time IS NULL THEN 'no slice' WHEN run_status = '{SUCCESS}' THEN 'admitted' END AS fate"
        file_routes = files.filter(col("source_name") == source.name).selectExpr(
            "dt", "file_hash", route_expr
        )
        routed_rows = lookup(
            candidates, file_routes, ["dt", "file_hash"], "left", no_larger_than=files
        )
        append_delivery(
            warehouse,
            source,
            routed_rows.filter("fate = 'admitted'").select(*rows.columns),
            days,
        )
        pending_rows = (
            routed_rows.filter("fate IS NULL")
            .select(*rows.columns)
            .dropDuplicates(["row_id"])
        )
        warehouse.replace_days(pending_table, pending_rows, "dt", days)
    by_file = warehouse.appended_since(source.raw_table, append_marker).groupBy(
        "dt", "file_hash"
    )
    return by_file.agg(
        lit(source.name).alias("source_name"), count("*").alias("rows_loaded")
    )


def _record_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    rows_added: DataFrame,
    now: datetime,
    config: dict,
    keep: Materializer,
) -> None:
    """Upsert new or changed runs and append their events to the run ledger. Size is bounded by the run schedule."""
    stored_runs = (
        warehouse.read(SLICE_RUNS_TABLE)
        if warehouse.has(SLICE_RUNS_TABLE)
        else runs.selectExpr("*", "0L AS rows_loaded").limit(0)
    )
    totals = (
        rows_added.union(stored_runs.select(*rows_added.columns))
        .groupBy("run_time")
        .sum("rows_loaded")
    )
    runs_with_counts = runs.join(
        totals.toDF(*rows_added.columns), "run_time", "left"
    ).fillna(0, ["rows_loaded"])
    changed_runs = keep(runs_with_counts.subtract(stored_runs))
    if not (warehouse.has(SLICE_RUNS_TABLE) and changed_runs.isEmpty()):
        events = to_run_events(
            changed_runs.withColumn("judged_at", timestamp_literal(now))
        )
        events = events.withColumn(
            "config_json", when(col("event_kind") == "finish", json.dumps(config))
        )
        writes = [
            partial(
                warehouse.replace,
                SLICE_RUNS_TABLE,
                upsert(stored_runs, changed_runs, "run_time"),
            ),
            partial(
                append_events, warehouse, events, [asc("run_time"), desc("event_kind")]
            ),
        ]
        run_together(warehouse.spark, writes)
