"""Update the phone book for users with missing phone numbers in the half-hourly user slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col
from pyspark.sql.streaming import StreamingQuery

from stakeline.clock import Clock, business_now
from stakeline.operators.contacts import find_missing_phone_ids
from stakeline.operators.merge import outcome
from stakeline.plans.contacts import look_up_phones
from stakeline.runtime import Materializer
from stakeline.sources.tables import LEDGER
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming.batches import start_stream

LOOKUPS = "phone_lookups"


def stream_phone_sync(
    warehouse: Warehouse,
    raw_user_stream: DataFrame,
    interval: str | None = None,
    include_masked: bool = False,
    clock: Clock = business_now,
) -> StreamingQuery:
    """Look up missing phone numbers in each batch, upsert the results and log which user IDs were written."""

    def process_batch(batch_df: DataFrame, materialize: Materializer) -> None:
        user_ids_df = materialize(
            find_missing_phone_ids(
                batch_df, warehouse.read(LEDGER), None, "realtime", include_masked
            )
        )
        if user_ids_df.isEmpty() and warehouse.has(LOOKUPS):
            return
        changes_df = look_up_phones(
            warehouse, user_ids_df, clock(), materialize, as_update=True
        )
        warehouse.append(LOOKUPS, changes_df.select("user_id", "updated_at", "outcome"))

    return start_stream(raw_user_stream, warehouse, LOOKUPS, process_batch, interval)


def net_changes(warehouse: Warehouse) -> DataFrame:
    """Return each upserted user's net ``outcome`` relative to the phone book before the stream's first run."""
    return (
        warehouse.read(LOOKUPS)
        .groupBy("user_id")
        .agg(outcome(bool_and(col("outcome") == "updated")))
    )
