"""Sort-based exact deduplication that compares full texts rather than relying on hash equality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from stakeline.llm.rows import doc_id, row_hash, replicate_documents
from stakeline.runtime import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
_SPLITTER_BYTES = 32

_RUN_SCHEMA = """doc_id long, row_hash long, position long, digest binary,
    run long, keep_id long, group_size long, is_open boolean, content binary"""


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, row_hash, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Exactly one
    row per group is kept: the one with the smallest id, nulls last. Repeated rows count as duplicates. A null text is
    treated as empty, and empty input returns an empty result.

    Texts are range-partitioned on sampled boundaries and sorted within each partition, and each is compared in full
    with the previous one. The partition key is the text's prefix, digest and id. This keeps the sample small regardless
    of text length, and avoids skew by spreading common prefixes and large duplicate groups across partitions.
    """
    content = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    texts = docs.select(doc_id(), row_hash(), content.alias("content")).withColumns(
        {
            "opening": substring("content", 1, _SPLITTER_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    id_order = col("doc_id").asc_nulls_last()
    sorted_texts = texts.repartitionByRange(
        "opening", "digest", id_order
    ).sortWithinPartitions("opening", "digest", "content", id_order, "row_hash")
    indexed = sorted_texts.drop("opening").withColumn(
        "position", monotonically_increasing_id()
    )
    runs = materialize(indexed.mapInArrow(_find_duplicate_runs, _RUN_SCHEMA))
    groups = (
        runs.filter("NOT is_open")
        .drop("content")
        .unionByName(_merge_open_runs(runs.filter("is_open")))
    )
    return groups.selectExpr(
        "doc_id",
        "row_hash",
        "keep_id",
        "group_size",
        "position = run AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the original rows that :func:`find_exact_duplicates` marks as kept."""
    return replicate_documents(docs, find_exact_duplicates(docs).filter("kept"), lit(1))


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of identical texts in each sorted batch, using the position of each run's first row as its id.

    A batch's first and last runs are open: they may continue in another batch or partition. Only open runs retain
    their text, and only on their first row.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        is_run_start = np.concatenate(
            [
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            ]
        )
        run_starts = np.flatnonzero(is_run_start)
        run_indices = np.cumsum(is_run_start) - 1
        is_open = (run_indices == 0) | (run_indices == run_indices[-1])
        run_cols = {
            "run": batch["position"].take(run_starts[run_indices]),
            "keep_id": batch["doc_id"].take(run_starts[run_indices]),
            "group_size": np.bincount(run_indices)[run_indices],
            "is_open": is_open,
            "content": content.take(
                pa.array(np.arange(len(batch)), mask=~(is_open & is_run_start))
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "row_hash", "position", "digest")}
            | run_cols
        )


def _merge_open_runs(open_runs: DataFrame) -> DataFrame:
    """Merge open runs with the same text across batch and partition boundaries."""
    first_rows = open_runs.filter("content IS NOT NULL")
    merged_runs = first_rows.groupBy("content").agg(
        F.min("run").alias("run"),
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    run_mapping = (
        first_rows.selectExpr("content", "run AS part")
        .join(merged_runs, "content")
        .drop("content")
    )
    members = open_runs.drop("content", "keep_id", "group_size").withColumnRenamed(
        "run", "part"
    )
    return members.join(run_mapping, "part").drop("part")
