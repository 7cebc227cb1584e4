"""Ingest CSV exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from stakeline.clock import Clock, business_now
from stakeline.functions.cleaning import clean_id
from stakeline.plans.archiving import archive_files
from stakeline.plans.ingest import FILE_KEY, load_items
from stakeline.runtime import Materializer, union_all
from stakeline.sources.blocks import drop_inline_bytes
from stakeline.sources.layouts import SOURCES
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming.batches import start_stream

ARRIVALS = "export_arrivals"


def stream_export_load(
    warehouse: Warehouse,
    files_df: DataFrame,
    trigger_interval: str | None = None,
    clock: Clock = business_now,
) -> StreamingQuery:
    """Archive incoming exports, append each distinct file to its raw table exactly once, and log every arrival."""

    def process_batch(batch_df: DataFrame, materialize: Materializer) -> None:
        archived_df = archive_files(warehouse, batch_df, materialize)
        arrivals_df = load_items(
            warehouse, archived_df, clock(), materialize
        ).items.select("source_path", *FILE_KEY, "outcome")
        if warehouse.has(ARRIVALS):
            arrivals_df = arrivals_df.join(
                warehouse.read(ARRIVALS), ["source_path", *FILE_KEY], "left_anti"
            )
        warehouse.append(ARRIVALS, arrivals_df)

    return start_stream(
        drop_inline_bytes(files_df),
        warehouse,
        ARRIVALS,
        process_batch,
        trigger_interval,
    )


def arrival_summary(warehouse: Warehouse) -> DataFrame:
    """Count files seen, files loaded, raw table rows and distinct users per load date and source."""
    group_keys = ["dt", "source_name"]
    file_counts_df = (
        warehouse.read(ARRIVALS)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS files_seen"),
            expr("count_if(outcome = 'loaded') AS files_loaded"),
        )
    )
    user_id = nullif(clean_id(col("user_id")), lit("")).alias("user_id")
    raw_df = union_all(
        warehouse.read(source.raw_table).select(
            "dt", lit(source.name).alias("source_name"), user_id
        )
        for source in SOURCES
    )
    raw_counts_df = raw_df.groupBy(*group_keys).agg(
        expr("count(*) AS rows_loaded"), expr("count(DISTINCT user_id) AS user_count")
    )
    return file_counts_df.join(raw_counts_df, group_keys, "left").fillna(0)
