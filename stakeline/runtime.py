"""Spark session setup, shared scratch space and other helpers common to all jobs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from functools import cache, reduce
from tempfile import TemporaryDirectory
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakeline.sources.storage import Storage

T = TypeVar("T")

# Writes a DataFrame once and reads it back: :func:`materialize`, or the function that :func:`scratch` yields.
Materializer = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_JOBS = 8
# Minimum and maximum on-disk bytes per sort task. Rows are about 30 times larger in memory.
SORT_TASK_BYTES = (2**20, 8 * 2**20)

# Spark estimates exabytes for a DataFrame without statistics.
_UNKNOWN_BYTES = 2**50

_MATERIALIZER_OVERRIDE: ContextVar[Materializer | None] = ContextVar(
    "diversion", default=None
)

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # A refresh generates several hundred classes; the default cache size of 100 would recompile them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few months of daily partitions on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Starting a stream clones the session, and an isolated clone gets its own class loader and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description at every stage, which for wide plans can take longer than the stage.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "stakeline", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a session with this package's defaults. Master and sizing normally come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_SPARK_CONF | settings)
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _local_temp_dir() -> TemporaryDirectory:
    """Return the directory used in place of shared storage in local mode. It is deleted when the process exits."""
    return TemporaryDirectory(prefix="stakeline-", ignore_cleanup_errors=True)


def _shared_storage(spark: SparkSession) -> Storage:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not (root or re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Storage(spark, root or _local_temp_dir().name)


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder below ``spark.checkpoint.dir``."""
    return _shared_storage(spark).locate(f"{prefix}-{uuid4().hex}")


def _write_and_read(
    rows: DataFrame, path: str, spark: SparkSession, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss and gives Spark accurate size statistics for choosing a broadcast or shuffle join.
    """
    spark = rows.sparkSession
    override = _MATERIALIZER_OVERRIDE.get()
    return (
        override(rows)
        if override
        else _write_and_read(rows, shared_folder(spark, "step"), spark)
    )


@contextmanager
def materializing_with(keep: Materializer) -> Iterator[None]:
    """Route this thread's :func:`materialize` calls to ``keep``, so jobs that persist results can use scratch space."""
    token = _MATERIALIZER_OVERRIDE.set(keep)
    try:
        yield
    finally:
        _MATERIALIZER_OVERRIDE.reset(token)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits.

    The function also accepts an optional ``partition_by`` column.
    """
    storage = _shared_storage(spark)
    folder = storage.new_folder("scratch-")

    def materialize_to_scratch(
        rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        return _write_and_read(
            rows, storage.locate(f"{folder}/{uuid4().hex}"), spark, partition_by
        )

    try:
        yield materialize_to_scratch
    finally:
        storage.discard(folder)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For stored data, it is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_sort_tasks(rows: DataFrame) -> int:
    """Return the task count needed to sort stored rows in bounded memory, or 1 if their size is small or unknown."""
    size, (min_bytes, max_bytes) = estimated_bytes(rows), SORT_TASK_BYTES
    task_bytes = min(
        max(size / rows.sparkSession.sparkContext.defaultParallelism, min_bytes),
        max_bytes,
    )
    return math.ceil(size / task_bytes) if 0 < size < _UNKNOWN_BYTES else 1


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether :func:`estimated_bytes` is within the broadcast join threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use the task slots that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples or dictionaries. Columns omitted from a dictionary are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_days(rows: DataFrame, column: str) -> set[date | None]:
    """Collect a date column's distinct values. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in rows.select(column).distinct().collect()}
