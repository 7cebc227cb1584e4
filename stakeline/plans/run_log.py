"""Record job start and finish events, and keep the run ledger in sync with them."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from stakeline.clock import Clock, business_now
from stakeline.operators.merge import upsert
from stakeline.operators.runs import FAILED, SUCCESS, compute_run_changes
from stakeline.runtime import literal_table, run_together, union_all
from stakeline.sources.tables import RUN_EVENTS, RUN_LEDGER, SCHEMAS, empty_table
from stakeline.sources.warehouse import Warehouse

_PROCESSED_EVENTS_KEY = "folded_events"


@dataclass
class RunProgress:
    """Progress reported by a running job: details for the finish event and the days completed so far."""

    message: str = "ok"
    details: dict = field(default_factory=dict)
    completed: set[date] = field(default_factory=set)
    failed_step: str | None = None

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Mark a block or decorated function as a named step, so failures can be traced to it. Steps may overlap."""
        try:
            yield
        except Exception:
            self.failed_step = self.failed_step or name
            raise

    def commit(
        self, warehouse: Warehouse, **steps: Callable[[], object] | None
    ) -> None:
        """Run the named steps concurrently in a single commit, skipping any that are ``None``."""
        if enabled_steps := {
            name: self.step(name)(func) for name, func in steps.items() if func
        }:
            with self.step(next(iter(enabled_steps))):
                warehouse.commit(
                    lambda: run_together(warehouse.spark, enabled_steps.values())
                )


def _last_event_id(warehouse: Warehouse) -> int | None:
    return (
        warehouse.read(RUN_EVENTS).agg(F.max("event_id")).first()[0]
        if warehouse.has(RUN_EVENTS)
        else None
    )


def _append_events(warehouse: Warehouse, events: Sequence[dict]) -> None:
    def append() -> None:
        first_id = (_last_event_id(warehouse) or 0) + 1
        events_with_ids = [
            {"event_id": event_id, **event}
            for event_id, event in enumerate(events, start=first_id)
        ]
        warehouse.append(
            RUN_EVENTS,
            literal_table(warehouse.spark, events_with_ids, SCHEMAS[RUN_EVENTS]),
        )

    warehouse.commit(append)


def append_events(
    warehouse: Warehouse, events: DataFrame, order: Sequence[Column]
) -> None:
    """Append a small DataFrame of events, assigning sequential IDs in the given order. Missing columns are null."""
    event_id = row_number().over(Window.orderBy(*order)).cast("bigint") + (
        _last_event_id(warehouse) or 0
    )
    empty_events = empty_table(warehouse.spark, RUN_EVENTS)
    warehouse.append(
        RUN_EVENTS,
        union_all([empty_events, events.withColumn("event_id", event_id)]).select(
            *empty_events.columns
        ),
    )


@contextmanager
def recorded_run(
    warehouse: Warehouse,
    days: Sequence[date],
    mode: str,
    config: dict,
    clock: Clock = business_now,
) -> Iterator[RunProgress]:
    """Log a run for each of ``days``. If the block raises, mark unfinished days as failed and record the step."""
    run_ids = {day: uuid4().hex for day in days}
    start_event = {"event_kind": "start", "event_time": clock(), "run_mode": mode}
    _append_events(
        warehouse,
        [
            {"run_id": run_id, "dt": day, **start_event}
            for day, run_id in run_ids.items()
        ],
    )
    progress = RunProgress()

    def log_finish(failure_fields: dict) -> None:
        success_event = {
            "event_kind": "finish",
            "event_time": clock(),
            "run_status": SUCCESS,
            "run_message": progress.message,
            "status_json": json.dumps(
                progress.details, default=str, ensure_ascii=False
            ),
            "config_json": json.dumps(config, default=str, ensure_ascii=False),
        }
        finish_events = {
            day: (
                success_event
                if day in progress.completed
                else success_event | failure_fields
            )
            for day in days
        }
        _append_events(
            warehouse,
            [
                {"run_id": run_id, **finish_events[day]}
                for day, run_id in run_ids.items()
            ],
        )

    try:
        yield progress
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        log_finish(
            {
                "run_status": FAILED,
                "failed_step": progress.failed_step,
                "run_message": message,
            }
        )
        raise
    log_finish({})


def refresh_run_ledger(warehouse: Warehouse) -> DataFrame:
    """Update the stored run ledger and return it.

    Events may arrive late and out of order, so any new event triggers reprocessing of the whole log, which is small.
    """

    def apply_events() -> None:
        if warehouse.has(RUN_EVENTS) and warehouse.notes.get(
            _PROCESSED_EVENTS_KEY
        ) != warehouse.mark(RUN_EVENTS):
            events = warehouse.read(RUN_EVENTS)
            adopted_runs = warehouse.read(RUN_LEDGER).join(
                events.filter("event_kind = 'start'"), "run_id", "left_anti"
            )
            warehouse.replace(
                RUN_LEDGER,
                upsert(
                    adopted_runs, compute_run_changes(adopted_runs, events), "run_id"
                ),
            )
            warehouse.notes[_PROCESSED_EVENTS_KEY] = warehouse.mark(RUN_EVENTS)

    warehouse.commit(apply_events)
    return warehouse.read(RUN_LEDGER)
