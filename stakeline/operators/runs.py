"""Aggregate job start and finish events into one row per run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    date_add,
    desc_nulls_last,
    explode,
    lit,
    sequence,
    when,
)

from stakeline.functions.dates import date_literal, seconds_between
from stakeline.operators.ranking import get_top_n

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def _status_time_sql(field: str) -> str:
    field_sql = f"try_variant_get(status, '$.{field}', 'string')"
    return rf"try_cast(regexp_substr({field_sql}, r'^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z') AS timestamp_ntz)"


def _status_list_length_sql(field: str) -> str:
    return f"array_size(try_variant_get(status, '$.{field}', 'array<variant>'))"


_START_EVENT_COLUMNS = {
    "dt": "start.dt",
    "run_mode": "start.run_mode",
    "started_at": "start.event_time",
}
_FINISH_EVENT_COLUMNS = {
    "ended_at": "finish.event_time",
    "failed_step": "finish.failed_step",
    "run_message": "finish.run_message",
    "config_json": "finish.config_json",
    "window_start": _status_time_sql("window_start"),
    "window_end": _status_time_sql("window_end"),
    "variants_ok": _status_list_length_sql("task_variant_success"),
    "variants_failed": _status_list_length_sql("task_variant_fail"),
}


def compute_run_changes(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ledger rows inserted or updated by applying ``events`` in ``event_id`` order.

    Only a run's latest start and finish are used. A finish is ignored unless an earlier start exists in ``events`` or
    the ledger. A restarted run is marked as running but retains the details of its previous finish.
    """
    start_filter = "FILTER (WHERE event_kind = 'start')"
    finish_filter = "FILTER (WHERE event_kind = 'finish')"
    finish_fields = "event_id, event_time, run_status, failed_step, run_message, config_json, status_json"
    events_by_run = events.groupBy("run_id").agg(
        F.expr(f"min(event_id) {start_filter} AS first_start"),
        F.expr(
            f"max_by(struct(event_id, event_time, dt, run_mode), event_id) {start_filter} AS start"
        ),
        F.expr(f"max_by(struct({finish_fields}), event_id) {finish_filter} AS finish"),
    )
    started_runs = (
        events_by_run.join(ledger.withColumn("was_stored", lit(True)), "run_id", "left")
        .filter("was_stored OR start IS NOT NULL")
        .selectExpr(
            "*",
            "finish IS NOT NULL AND (was_stored OR finish.event_id > first_start) AS finished",
            "try_parse_json(finish.status_json) AS status",
        )
    )
    status_sql = f"""CASE WHEN finished AND (start IS NULL OR finish.event_id > start.event_id) THEN finish.run_status
                      WHEN start IS NOT NULL THEN '{RUNNING}' ELSE run_status END"""
    column_exprs = {
        "run_id": "run_id",
        "run_status": status_sql,
        **{
            name: f"IF(start IS NOT NULL, {expr}, {name})"
            for name, expr in _START_EVENT_COLUMNS.items()
        },
        **{
            name: f"IF(finished, {expr}, {name})"
            for name, expr in _FINISH_EVENT_COLUMNS.items()
        },
    }
    return started_runs.selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in ledger.columns)
    )


def get_recent_runs(ledger: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest runs by start time, with a duration for those that have finished."""
    recent_runs = get_top_n(
        ledger, [desc_nulls_last("started_at"), asc("run_id")], count, "run_rank"
    )
    duration = seconds_between(col("started_at"), col("ended_at"))
    return recent_runs.select(
        *(
            "run_id",
            "run_rank",
            "dt",
            "run_mode",
            "started_at",
            "run_status",
            "failed_step",
        ),
        when(~col("run_status").eqNullSafe(RUNNING), duration).alias(
            "duration_seconds"
        ),
    )


def get_pending_dates(ledger: DataFrame, end_date: date) -> DataFrame:
    """Return the dates after the latest successful ``dt`` through ``end_date``. Earlier failures are not retried."""
    end_date_lit = date_literal(end_date)
    last_success = (
        ledger.filter(col("run_status") == SUCCESS)
        .agg(F.max("dt").alias("done"))
        .filter(col("done") < end_date_lit)
    )
    return last_success.select(
        explode(sequence(date_add("done", 1), end_date_lit)).alias("dt")
    )
