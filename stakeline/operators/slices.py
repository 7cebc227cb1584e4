"""Group half-hourly export slices into runs and check that each run has all required slices."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    substring_index,
    when,
)

from stakeline.operators.export_windows import SLICE_MINUTES, get_slice_variants
from stakeline.operators.runs import FAILED, SUCCESS
from stakeline.runtime import union_all
from stakeline.sources.layouts import Source, get_source_names

RUN_MODE = "slices"
RUN_INTERVAL = timedelta(minutes=SLICE_MINUTES)


def floor_to_run_time(timestamp: datetime) -> datetime:
    """Round a timestamp down to the start of its half-hour interval."""
    return timestamp - (timestamp - datetime.min) % RUN_INTERVAL


def with_run_times(entries: DataFrame, sources: Collection[Source]) -> DataFrame:
    """Add the base ``variant`` and ``run_time`` to ledger entries. Only slices of ``sources`` get a ``run_time``."""
    epoch = "TIMESTAMP_NTZ '0001-01-01'"
    minutes = SLICE_MINUTES
    floor_sql = f"timestampadd(MINUTE, timestampdiff(MINUTE, {epoch}, inserted_at) DIV {minutes} * {minutes}, {epoch})"
    variant = substring_index("task_variant", "__", 1)
    run_time = when(variant.isin(get_slice_variants(sources)), expr(floor_sql))
    return entries.withColumns({"variant": variant, "run_time": run_time})


def evaluate_runs(
    slices: DataFrame,
    run_times: DataFrame,
    sources: Collection[Source],
    core_sources: Collection[Source],
) -> DataFrame:
    """Return one row per run in ``slices`` or ``run_times``. A run fails if any core source variant is missing."""

    def find_missing(expected: list[str], column: str) -> Column:
        return array_except(lit(expected).cast("array<string>"), collect_set(column))

    core_variants = get_slice_variants(
        [source for source in sources if source in core_sources]
    )
    return (
        union_all([slices.filter("run_time IS NOT NULL"), run_times])
        .groupBy("run_time")
        .agg(
            when(size(find_missing(core_variants, "variant")) > 0, FAILED)
            .otherwise(SUCCESS)
            .alias("run_status"),
            F.min("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
            count("variant").cast("int").alias("slices"),
            sort_array(collect_set("variant")).alias("variants"),
            find_missing(get_slice_variants(sources), "variant").alias(
                "missing_variants"
            ),
            sort_array(collect_set("source_name")).alias("sources"),
            find_missing(sorted(get_source_names(sources)), "source_name").alias(
                "missing_sources"
            ),
        )
    )


def to_run_events(runs: DataFrame) -> DataFrame:
    """Build a start and a finish event per run, without ``event_id``. Run ids are stable across re-evaluations."""
    status_sql = """named_struct(
        'source_success', sources,
        'source_fail', map_from_arrays(missing_sources, array_repeat('no_export', size(missing_sources))),
        'task_variant_success', variants, 'task_variant_fail', missing_variants,
        'window_start', coalesce(left(string(window_start), 19), ''),
        'window_end', coalesce(left(string(window_end), 19), ''))"""
    common_exprs = [f"'{RUN_MODE} ' || string(run_time) AS run_id", "run_time"]
    start_events = runs.selectExpr(
        *common_exprs,
        "'start' AS event_kind",
        "run_time AS event_time",
        "date(run_time) AS dt",
        f"'{RUN_MODE}' AS run_mode",
    )
    is_failed = f"run_status = '{FAILED}'"
    finish_events = runs.selectExpr(
        *(
            *common_exprs,
            "'finish' AS event_kind",
            "greatest(judged_at, run_time) AS event_time",
            "run_status",
        ),
        f"IF({is_failed}, 'coverage', NULL) AS failed_step",
        f"IF({is_failed}, 'no slice of ' || array_join(missing_variants, ', '), rows_loaded || ' rows') AS run_message",
        f"to_json({status_sql}) AS status_json",
    )
    return union_all([start_events, finish_events])


def build_run_report(runs: DataFrame) -> DataFrame:
    """Format stored runs for reporting, converting array columns to counts or comma-separated strings."""
    return runs.selectExpr(
        *("run_time", "run_status", "window_start", "window_end"),
        "slices AS variants_ok",
        "size(missing_variants) AS variants_failed",
        "array_join(missing_sources, ',') AS missing_sources",
        "rows_loaded",
    )
