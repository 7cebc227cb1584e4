"""Apply the admission policy to each run of streamed half-hourly slices."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from stakeline.clock import Clock, business_now
from stakeline.plans.admission import SLICE_RUNS_TABLE, AdmissionPolicy, admit_slices
from stakeline.plans.ingest import Increment
from stakeline.runtime import Materializer
from stakeline.sources.layouts import get_source_names
from stakeline.sources.tables import LEDGER
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming.batches import multiplex_streams, separated, start_stream


def admit_arrivals(
    warehouse: Warehouse,
    streams: Mapping[str, DataFrame],
    admission: AdmissionPolicy = AdmissionPolicy(),
    clock: Clock = business_now,
) -> None:
    """Process rows added to the raw table and ledger streams, keyed by table name, since the last call.

    Call this every half hour. If no data has arrived, the missed runs are still recorded as failed.
    """
    selected_streams = {
        name: streams[name]
        for name in (*(source.raw_table for source in admission.sources), LEDGER)
    }
    processed_batches = []

    def process_batch(batch_df: DataFrame, _: Materializer) -> None:
        with separated(batch_df, selected_streams) as table_batches:
            rows_by_source = {
                source: table_batches[source.raw_table] for source in admission.sources
            }
            admit_slices(
                warehouse,
                Increment(rows_by_source, table_batches[LEDGER]),
                clock(),
                admission,
            )
        processed_batches.append(batch_df)

    checkpoint_name = "-".join([SLICE_RUNS_TABLE, *get_source_names(admission.sources)])
    start_stream(
        multiplex_streams(selected_streams),
        warehouse,
        checkpoint_name,
        process_batch,
        every=None,
    ).awaitTermination()
    if not processed_batches:
        warehouse.commit(
            partial(admit_slices, warehouse, Increment({}), clock(), admission)
        )
