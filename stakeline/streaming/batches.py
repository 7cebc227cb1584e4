"""Shared streaming helpers for building input streams and committing each micro-batch as one warehouse transaction.

Corrections can arrive weeks late and must still be applied, so no stream uses a watermark. State is stored in the
warehouse tables, and every merge into them is idempotent, so a batch that Spark replays after a restart has no effect.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stakeline.runtime import (
    Materializer,
    run_together,
    scratch,
    shared_folder,
    union_all,
)
from stakeline.sources.tables import TableFolder
from stakeline.sources.warehouse import COMPRESSION, Warehouse

REPLAY_BATCHES = 3
REPLAY_FILE_ROWS = 2**20

BatchHandler = Callable[[DataFrame, Materializer], None]


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler(batch, materialize)`` for each micro-batch.

    ``every`` is a trigger interval such as ``"30 minutes"``, or ``None`` to process all available data and stop.
    The checkpoint is stored in the warehouse folder under ``name``, so a restarted query resumes where it left off.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch(warehouse.spark) as materialize:
            handler(batch, materialize)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Run :func:`for_each_batch` with one transaction per micro-batch, retrying on write conflicts."""

    def commit_batch(batch: DataFrame, materialize: Materializer) -> None:
        warehouse.commit(partial(handler, batch, materialize))

    return for_each_batch(stream_df, warehouse, name, commit_batch, every)


def _shared_column_mapping(
    streams: Mapping[str, DataFrame],
) -> dict[str, dict[str, str]]:
    """Map each table's columns to multiplexed stream columns. All tables share the n-th column of each data type."""
    shared_columns, mappings = {}, {}
    for table, stream_df in streams.items():
        type_counts, mappings[table] = Counter(), {}
        for field in stream_df.schema:
            type_counts[field.dataType] += 1
            mappings[table][field.name] = shared_columns.setdefault(
                (field.dataType, type_counts[field.dataType]),
                f"cell_{len(shared_columns)}",
            )
    return mappings


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables' streams into one so that they share micro-batches and a checkpoint.

    The tables share flat columns because Spark's cache supports neither compression nor field pruning for structs.
    """
    return union_all(
        streams[table]
        .toDF(*column_mapping.values())
        .withColumn("table_name", lit(table))
        for table, column_mapping in _shared_column_mapping(streams).items()
    )


@contextmanager
def separated(
    batch: DataFrame, streams: Mapping[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Split a batch of multiplexed ``streams`` by table. The batch is read once and cached until the context exits."""
    batch.persist()
    try:
        yield {
            table: batch.filter(col("table_name") == table)
            .select(*column_mapping.values())
            .toDF(*column_mapping)
            for table, column_mapping in _shared_column_mapping(streams).items()
        }
    finally:
        batch.unpersist()


def replay_table(
    folder: TableFolder, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of about ``batches`` micro-batches, to backfill through a streaming job.

    Spark splits micro-batches only at file boundaries, so all rows are first copied into files with equal row counts.
    """
    spark = folder.spark
    table_df = folder.read(name)
    path = shared_folder(folder.spark, "arrivals")
    rows_per_file = min(math.ceil(table_df.count() / batches), REPLAY_FILE_ROWS)
    table_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression=COMPRESSION
    )
    files_per_batch = math.ceil(
        len(spark.read.schema(table_df.schema).parquet(path).inputFiles()) / batches
    )
    return (
        spark.readStream.schema(table_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_tables(
    folder: TableFolder, names: Sequence[str], batches: int = REPLAY_BATCHES
) -> dict[str, DataFrame]:
    replay_tasks = [partial(replay_table, folder, name, batches) for name in names]
    return dict(zip(names, run_together(folder.spark, replay_tasks)))
