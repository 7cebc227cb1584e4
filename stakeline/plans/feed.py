"""Incrementally ingest external raw tables and their ledger by tracking consumed files rather than a global watermark.

A load may become visible long after its timestamp. The warehouse therefore records each feed file it has read in the
same commit as the file's rows, and a run opens only files that are new, have changed, or contain rows that were not
yet due.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit

from stakeline.functions.dates import timestamp_literal
from stakeline.plans.ingest import Increment, append_increment
from stakeline.runtime import literal_table, run_together, union_all
from stakeline.sources.layouts import Source, get_source_names
from stakeline.sources.tables import LEDGER, TableFolder, empty_table
from stakeline.sources.warehouse import Warehouse

CONSUMED_FILES_TABLE = "consumed_feed_files"

# Ledger files are tracked per source, since a run may ingest only some sources. ``next_due`` is the earliest timestamp
# among a file's unconsumed rows, or null once the file is fully consumed.
_FILE_KEY = ["table_name", "source_name", "file_uri"]
_CONSUMED_SCHEMA = """table_name string, source_name string, file_uri string, file_size bigint, modified_micros bigint,
    next_due timestamp_ntz"""


def take_arrivals(
    warehouse: Warehouse, feed: TableFolder, now: datetime, sources: Sequence[Source]
) -> DataFrame:
    """Append unconsumed rows and ledger entries timestamped before ``now``, and return those entries.

    Rows are appended exactly once, even if their file arrives late or was rewritten or compacted.
    """
    spark = warehouse.spark
    consumed_files = (
        warehouse.read(CONSUMED_FILES_TABLE)
        if warehouse.has(CONSUMED_FILES_TABLE)
        else literal_table(spark, [], _CONSUMED_SCHEMA)
    )
    if not (pending_files := _list_pending_files(feed, consumed_files, now, sources)):
        return empty_table(spark, LEDGER)

    files_by_table_source = defaultdict(list)
    for file in pending_files:
        files_by_table_source[file.table_name, file.source_name].append(file)
    unconsumed_dfs = {
        key: _read_unconsumed_rows(feed, *key, files)
        for key, files in files_by_table_source.items()
    }
    is_deferred = col("stamp") >= timestamp_literal(now)
    due_dfs = {
        key: df.filter(isnull("stamp") | ~is_deferred).drop("stamp", "file_uri")
        for key, df in unconsumed_dfs.items()
    }
    entries = union_all(
        [
            empty_table(spark, LEDGER),
            *(df for (table, _), df in due_dfs.items() if table == LEDGER),
        ]
    )
    raw_by_source = {
        source: due_dfs[key]
        for source in sources
        if (key := (source.raw_table, source.name)) in due_dfs
    }

    deferred_rows = union_all(
        df.filter(is_deferred).selectExpr(
            f"'{table}' AS table_name",
            f"'{source_name}' AS source_name",
            "file_uri",
            "stamp",
        )
        for (table, source_name), df in unconsumed_dfs.items()
    )
    scanned_files = literal_table(spark, pending_files, _CONSUMED_SCHEMA).drop(
        "next_due"
    )
    checkpoints = scanned_files.join(
        deferred_rows.groupBy(*_FILE_KEY).agg(F.min("stamp").alias("next_due")),
        _FILE_KEY,
        "left",
    )
    writes = [
        lambda: append_increment(warehouse, Increment(raw_by_source, entries)),
        lambda: warehouse.replace(
            CONSUMED_FILES_TABLE,
            consumed_files.join(scanned_files, _FILE_KEY, "left_anti").unionByName(
                checkpoints
            ),
        ),
    ]
    with warehouse.transaction():
        run_together(spark, writes)
    return entries


def _list_pending_files(
    feed: TableFolder,
    consumed_files: DataFrame,
    now: datetime,
    sources: Sequence[Source],
) -> list[Row]:
    """List the feed files that are new, have changed, or contain rows that are now due.

    Only file metadata is collected, and only for files whose scan Spark has to plan anyway.
    """
    sources_by_table = {source.raw_table: [source.name] for source in sources} | {
        LEDGER: get_source_names(sources)
    }
    feed_files = union_all(
        feed.files(table).select(
            lit(table).alias("table_name"),
            explode(lit(source_names)).alias("source_name"),
            "*",
        )
        for table, source_names in sources_by_table.items()
    )
    file_states = feed_files.join(
        consumed_files.withColumn("is_known", lit(True)), feed_files.columns, "left"
    )
    return (
        file_states.filter(
            isnull("is_known") | (col("next_due") < timestamp_literal(now))
        )
        .drop("is_known")
        .collect()
    )


def _read_unconsumed_rows(
    feed: TableFolder, table: str, source_name: str, files: Sequence[Row]
) -> DataFrame:
    """Read a source's rows from ``files``, with their timestamp as ``stamp``.

    Partially consumed files resume from the earliest ``next_due`` among them.
    """
    timestamp_col = col("inserted_at" if table == LEDGER else "ingested_at")
    scans = []
    if new_uris := [file.file_uri for file in files if not file.next_due]:
        scans.append(feed.read_files(table, new_uris))
    if next_due_by_uri := {
        file.file_uri: file.next_due for file in files if file.next_due
    }:
        scans.append(
            feed.read_files(table, next_due_by_uri).filter(
                timestamp_col >= timestamp_literal(min(next_due_by_uri.values()))
            )
        )
    df = union_all(scans).withColumn("stamp", timestamp_col)
    return df.filter(col("source_name") == source_name) if table == LEDGER else df
