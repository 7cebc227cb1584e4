"""Schedule the half-hourly refresh over streams. Gaps grow and even-hour runs fall due with or without new data."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.clock import Clock, business_now
from stakeline.operators.export_windows import SLICE_MINUTES
from stakeline.plans.archiving import archive_files
from stakeline.plans.ingest import Increment, append_increment, load_items
from stakeline.plans.refresh import RefreshOptions, run_refresh
from stakeline.runtime import Materializer
from stakeline.sources.blocks import drop_inline_bytes
from stakeline.sources.layouts import get_source_names
from stakeline.sources.tables import LEDGER
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming.batches import for_each_batch, multiplex_streams, separated

# Appends a batch to the raw tables and returns its manifest items or ledger entries.
Loader = Callable[[DataFrame, Materializer], DataFrame]


@dataclass(frozen=True, kw_only=True)
class Schedule(RefreshOptions):
    """Refresh immediately, then at each wall-clock multiple of ``every``. Run only once if ``every`` is ``None``."""

    every: timedelta | None = timedelta(minutes=SLICE_MINUTES)
    clock: Clock = business_now
    sleep: Callable[[float], None] = time.sleep

    def repeat(self, job: Callable[[], None]) -> None:
        job()
        while self.every:
            self.sleep(
                (
                    self.every - (self.clock() - datetime.min) % self.every
                ).total_seconds()
            )
            job()


def _refresh_available_now(
    warehouse: Warehouse,
    target: Warehouse | None,
    stream: DataFrame,
    name: str,
    load: Loader,
    schedule: Schedule,
) -> None:
    """Run one refresh per micro-batch of new data, or a single refresh if there is no new data."""
    processed_batches = []

    def process_batch(batch_df: DataFrame, materialize: Materializer) -> None:
        run_refresh(
            warehouse,
            target,
            partial(load, batch_df, materialize),
            schedule.clock(),
            schedule,
        )
        processed_batches.append(batch_df)

    # Each set of sources has its own checkpoint, so data skipped by one set is still available to another.
    checkpoint_name = "-".join([name, *get_source_names(schedule.sources)])
    for_each_batch(
        stream, warehouse, checkpoint_name, process_batch, every=None
    ).awaitTermination()
    if not processed_batches:
        run_refresh(warehouse, target, None, schedule.clock(), schedule)


def refresh_from_tables(
    warehouse: Warehouse,
    target: Warehouse | None,
    streams: Mapping[str, DataFrame],
    schedule: Schedule = Schedule(),
) -> None:
    """Run scheduled refreshes from the raw table and ledger streams, which are keyed by table name."""
    selected_streams = {
        name: streams[name]
        for name in (*(source.raw_table for source in schedule.sources), LEDGER)
    }

    def load(batch_df: DataFrame, materialize: Materializer) -> DataFrame:
        with separated(batch_df, selected_streams) as table_batches:
            rows_by_source = {
                source: table_batches[source.raw_table] for source in schedule.sources
            }
            ledger_df = materialize(
                table_batches[LEDGER].filter(
                    col("source_name").isin(get_source_names(schedule.sources))
                )
            )
            append_increment(warehouse, Increment(rows_by_source, ledger_df))
        return ledger_df

    schedule.repeat(
        partial(
            _refresh_available_now,
            warehouse,
            target,
            multiplex_streams(selected_streams),
            "tables",
            load,
            schedule,
        )
    )


def refresh_from_exports(
    warehouse: Warehouse,
    target: Warehouse | None,
    files: DataFrame,
    schedule: Schedule = Schedule(),
) -> None:
    """Run scheduled refreshes from a stream of incoming CSV slices, archiving and loading each file."""

    def load(batch_df: DataFrame, materialize: Materializer) -> DataFrame:
        manifest_items = archive_files(
            warehouse, batch_df, materialize, schedule.sources
        )
        return load_items(
            warehouse, manifest_items, schedule.clock(), materialize
        ).items

    schedule.repeat(
        partial(
            _refresh_available_now,
            warehouse,
            target,
            drop_inline_bytes(files),
            "exports",
            load,
            schedule,
        )
    )
