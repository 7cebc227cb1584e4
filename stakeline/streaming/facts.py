"""Streaming jobs that incrementally update a source's fact table and its aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakeline.operators.profile import compute_daily_totals
from stakeline.plans.incremental import update_facts
from stakeline.plans.ingest import Increment, append_increment
from stakeline.reports.games import bonus_totals
from stakeline.reports.payments import payment_windows
from stakeline.runtime import Materializer
from stakeline.sources.layouts import BET, BONUS, RECHARGE, Source
from stakeline.sources.tables import LEDGER
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming.batches import multiplex_streams, separated, start_stream

BET_TOTALS = "bet_totals"
BONUS_TOTALS = "bonus_totals"
PAYMENT_WINDOWS = "payment_windows"


def _ingest_batch(
    warehouse: Warehouse,
    source: Source,
    batch_df: DataFrame,
    ledger_df: DataFrame | None = None,
) -> None:
    """Append a batch to its raw table, so later rebuilds include it, and merge it into the fact table."""
    append_increment(warehouse, Increment({source: batch_df}, ledger_df))
    update_facts(warehouse, [source])


def _refresh_totals(
    warehouse: Warehouse,
    table: str,
    source: Source,
    aggregate: Callable[[DataFrame], DataFrame],
    undated: bool = False,
) -> None:
    """Recompute aggregates for days whose facts were changed by any job, removing groups with no remaining facts."""
    changed_days = warehouse.days_changed_since(
        source.fact_table, warehouse.notes.get(table, {})
    )
    changed_days = changed_days if undated else changed_days - {None}
    warehouse.replace_days(
        table,
        aggregate(warehouse.read(source.fact_table, changed_days)),
        "biz_date",
        changed_days,
    )
    warehouse.notes[table] = warehouse.day_marks(source.fact_table)


def stream_facts(
    warehouse: Warehouse,
    source: Source,
    raw_stream: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the deposit, withdrawal or bet fact table from a stream of raw rows."""

    def process_batch(batch_df: DataFrame, _: Materializer) -> None:
        _ingest_batch(warehouse, source, batch_df)

    return start_stream(
        raw_stream, warehouse, source.fact_table, process_batch, interval
    )


def stream_bet_totals(
    warehouse: Warehouse, raw_stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily betting totals per user. Re-exported or corrected bets are counted once."""

    def process_batch(batch_df: DataFrame, _: Materializer) -> None:
        _ingest_batch(warehouse, BET, batch_df)
        _refresh_totals(
            warehouse,
            BET_TOTALS,
            BET,
            lambda bets_df: compute_daily_totals(bets_df, BET),
        )

    return start_stream(raw_stream, warehouse, BET_TOTALS, process_batch, interval)


def stream_payment_windows(
    warehouse: Warehouse, raw_stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain half-hour windows per payment channel, applying status changes however late they arrive."""

    def process_batch(batch_df: DataFrame, _: Materializer) -> None:
        _ingest_batch(warehouse, RECHARGE, batch_df)
        _refresh_totals(warehouse, PAYMENT_WINDOWS, RECHARGE, payment_windows)

    return start_stream(raw_stream, warehouse, PAYMENT_WINDOWS, process_batch, interval)


def stream_bonus_totals(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    ledger_stream: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily bonus totals as newer slices, and finally the full-day file, supersede earlier files."""
    streams = {BONUS.raw_table: raw_stream, LEDGER: ledger_stream}

    def process_batch(batch_df: DataFrame, _: Materializer) -> None:
        with separated(batch_df, streams) as table_batches:
            ledger_df = table_batches[LEDGER].filter(f"source_name = '{BONUS.name}'")
            _ingest_batch(warehouse, BONUS, table_batches[BONUS.raw_table], ledger_df)
        _refresh_totals(warehouse, BONUS_TOTALS, BONUS, bonus_totals, undated=True)

    return start_stream(
        multiplex_streams(streams), warehouse, BONUS_TOTALS, process_batch, interval
    )
