"""Helpers for applying decisions computed on narrow projections back to the full documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from stakeline.operators.ranking import get_top_n_per_group

_REPEAT_BATCH_SIZE = 4096


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_hash(content_columns: Sequence[str] = ("text",)) -> Column:
    """Hash the content columns to distinguish rows with duplicate or null ids."""
    return xxhash64(
        *content_columns, *(isnull(column) for column in content_columns)
    ).alias("row_hash")


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``index_column``."""
    batch_starts = expr(
        f"explode(sequence(0L, {count_column} - 1, {_REPEAT_BATCH_SIZE}))"
    )
    copy_indices = expr(
        f"explode(sequence({index_column}, least({index_column} + {_REPEAT_BATCH_SIZE}, {count_column}) - 1))"
    )
    return (
        df.filter(f"{count_column} > 0")
        .withColumn(index_column, batch_starts)
        .withColumn(index_column, copy_indices)
        .drop(count_column)
    )


def with_random_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a deterministic pseudorandom 64-bit value that differs even between duplicate rows."""
    numbered = repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias("times")), "times", "draw"
    )
    return numbered.withColumn("draw", xxhash64(*numbered.columns, lit(seed)))


def _row_key(content_hash: Column) -> Column:
    """Build a string join key. A struct key would be cast by the join, causing a second shuffle of the documents."""
    return concat_ws(" ", content_hash, doc_id()).alias("key")


def replicate_documents(
    docs: DataFrame,
    decisions: DataFrame,
    copies: Column,
    content_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Replicate each document, with all its columns, by the ``copies`` expression evaluated on ``decisions``.

    Decisions are joined to documents on ``doc_id`` and the :func:`row_hash` of ``content_columns``. Rows that share
    both are interchangeable: they are deduplicated to one row, which is repeated by the sum of their copy counts.
    """
    copy_counts = decisions.groupBy(_row_key(col("row_hash"))).agg(
        F.sum(copies).alias("copies")
    )
    keyed_docs = docs.select(
        _row_key(row_hash(content_columns)), struct("*").alias("doc")
    )
    unique_docs = get_top_n_per_group(
        keyed_docs, ["key"], [xxhash64(to_json(col("doc").dropFields("text")))]
    )
    return repeat_rows(
        unique_docs.join(copy_counts.filter("copies > 0"), "key"), "copies", "copy"
    ).select("doc.*")
