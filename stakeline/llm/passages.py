"""Remove repeated passages using suffix arrays: drop every byte of any window that also occurs at another position.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned to co-locate identical windows:

1. Assign each window an :mod:`anchor <stakeline.llm.anchors>` key. A window with a unique key cannot be a duplicate.
2. Shuffle the remaining windows into blocks by key, combining adjacent windows into excerpts.
3. Sort each block's suffixes in two stages. Adjacent suffixes whose common prefix covers a full window are duplicates.

Hashes are only used for partitioning; matches are confirmed on the bytes. A hot key, such as that of a licence found in
every third document, is salted across several blocks. Each block forwards one copy of each of that key's excerpts to
another pass with more selective keys, until every key fits in one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stakeline.llm.anchors import split_anchored_runs
from stakeline.llm.rows import doc_id
from stakeline.llm.suffix_array import build_lcp_array, build_suffix_array
from stakeline.llm.texts import (
    flatten_bytes,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_slices,
)
from stakeline.operators.joins import lookup
from stakeline.operators.ranking import get_top_n_per_group
from stakeline.runtime import Materializer, materialize, scratch, union_all

WINDOW = 400
CHUNK_BYTES = 1 << 18
MAX_EXCERPTS = 2048

_SLICE_BYTES = 1 << 17
_BLOCK_BYTES = 1 << 18
_TASK_EXCERPTS = 1 << 15
_REACH_STEP = 8
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)

_ROW_KEY_COLUMNS = ["doc", "row"]
_POSITION_COLUMNS = [*_ROW_KEY_COLUMNS, "start"]
_POSITION_SCHEMA = "doc long, row long, start long"


def find_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    chunk_bytes: int = CHUNK_BYTES,
    max_excerpts: int = MAX_EXCERPTS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per row, with the maximal removed byte ranges and the remaining bytes.

    A UTF-8 byte is removed if it is part of a ``window``-byte sequence that also occurs elsewhere, in the same text or
    another. All occurrences are removed, including those in duplicate rows. Null text is treated as empty, texts shorter
    than a window are unchanged, and empty input gives empty output. Texts of any length are searched in chunks of
    ``chunk_bytes``. Neither that nor ``max_excerpts``, the excerpt budget per key in a block, affects the result.
    """
    annotated = _with_spans(
        docs.select(doc_id(), "text"), window, chunk_bytes, max_excerpts
    )
    return annotated.select(
        "doc.doc_id",
        expr("bigint(length(content)) AS n_bytes"),
        "spans",
        _remove_spans().alias("kept"),
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from each text, keeping partially covered characters."""
    annotated = _with_spans(docs, window, CHUNK_BYTES, MAX_EXCERPTS)
    text = when(
        col("doc.text").isNotNull(), _remove_spans(whole_characters=True).cast("string")
    )
    return annotated.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _with_row_keys(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select binary ``content`` with a non-null ``doc, row`` key that is shared only by interchangeable rows."""
    content = coalesce("text", lit("")).cast("binary")
    key_columns = [
        coalesce(doc_id(), lit(0)).alias("doc"),
        xxhash64("text", isnull("doc_id")).alias("row"),
    ]
    return docs.select(*key_columns, content.alias("content"), *extra_columns)


def _with_spans(
    docs: DataFrame, window: int, chunk_bytes: int, max_excerpts: int
) -> DataFrame:
    """Return ``doc, content, spans``: each input row as a struct, its text as bytes and its repeated spans."""
    if min(window, chunk_bytes) < 1 or max_excerpts < 2:
        raise ValueError(
            "windows and chunks need at least one byte, and a block room for two excerpts of a key"
        )
    with scratch(docs.sparkSession) as keep:
        pieces, reach, repeat_dfs = (
            _split_into_chunks(docs, window, chunk_bytes),
            max(window * 4 // 5, 1),
            [],
        )
        while not repeat_dfs or not pieces.isEmpty():
            results = keep(_search(pieces, window, reach, max_excerpts, keep))
            repeat_dfs.append(results.filter("stop IS NOT NULL").drop("content"))
            pieces, reach = results.filter("stop IS NULL").drop("stop"), max(
                reach // _REACH_STEP, 1
            )
        spans = materialize(_merge_spans(union_all(repeat_dfs)))
    joined = (
        _with_row_keys(docs, struct("*").alias("whole"))
        .drop("content")
        .join(spans, _ROW_KEY_COLUMNS, "left")
    )
    return joined.selectExpr(
        "whole AS doc",
        "binary(coalesce(whole.text, '')) AS content",
        "coalesce(spans, array()) AS spans",
    )


def _split_into_chunks(docs: DataFrame, window: int, chunk_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is fully contained in exactly one chunk."""
    last_start = f"bigint(length(content)) - {window}"
    starts = expr(
        f"explode(IF({last_start} >= 0, sequence(0L, {last_start}, {chunk_bytes}), NULL))"
    )
    chunk = expr(f"substring(content, start + 1, {chunk_bytes + window - 1})")
    return _with_row_keys(docs).withColumn("start", starts).withColumn("content", chunk)


def _search(
    pieces: DataFrame, window: int, reach: int, max_excerpts: int, keep: Materializer
) -> DataFrame:
    """Run one search pass, returning repeated spans (``stop`` set) and excerpts for the next pass (``content`` set)."""
    keys = keep(
        pieces.mapInArrow(
            partial(_extract_anchor_keys, window, reach),
            f"{_POSITION_SCHEMA}, key long, anchors long",
        )
    )
    key_counts = keys.groupBy("key").agg(
        count("*").alias("excerpts"), F.sum("anchors").alias("anchors")
    )
    duplicate_keys = keep(key_counts.filter("anchors > 1").drop("anchors"))
    key_with_parts = struct("key", ceil(col("excerpts") / max_excerpts).alias("parts"))
    candidate_keys = (
        lookup(keys, duplicate_keys, ["key"])
        .groupBy(*_POSITION_COLUMNS)
        .agg(collect_set(key_with_parts).alias("wanted"))
    )

    # Two copies of a duplicate row are enough to detect the repeat.
    candidates = get_top_n_per_group(
        pieces, _POSITION_COLUMNS, [col("start")], count=2
    ).join(candidate_keys, _POSITION_COLUMNS)
    schema = f"{_POSITION_SCHEMA}, key long, parts long, content binary"
    excerpts = candidates.mapInArrow(partial(_extract_excerpts, window, reach), schema)
    salted = excerpts.withColumn(
        "key", xxhash64("key", pmod(xxhash64(*_POSITION_COLUMNS), "parts"))
    )
    # Suffix sorting costs far more than the input size suggests, so fix the partition count to prevent coalescing.
    num_partitions = (
        1 + (duplicate_keys.agg(F.sum("excerpts")).first()[0] or 0) // _TASK_EXCERPTS
    )
    sorted_excerpts = salted.repartition(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    return sorted_excerpts.mapInArrow(
        partial(_find_repeats_in_blocks, window),
        f"{_POSITION_SCHEMA}, stop long, content binary",
    )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge each row's adjacent or overlapping spans and collect them into a sorted array."""
    preceding_rows = "OVER (PARTITION BY doc, row ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    longest_spans = (
        repeats.repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("stop").alias("stop"))
    )
    with_island_starts = longest_spans.selectExpr(
        "*", f"IF(start <= max(stop) {preceding_rows}, NULL, start) AS opens"
    )
    islands = with_island_starts.withColumn(
        "start", expr("max(opens) OVER (PARTITION BY doc, row ORDER BY start)")
    )
    spans = islands.groupBy(*_POSITION_COLUMNS).agg(F.max("stop").alias("stop"))
    return spans.groupBy(*_ROW_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _remove_spans(whole_characters: bool = False) -> Column:
    """Remove ``spans`` from ``content``. Rows with spans use a UDF because SQL would copy the text once per span."""

    def remove_from_row(content: bytes, spans: list[dict]) -> bytes:
        parts, offset = [], 0
        for start, stop in map(dict.values, spans):
            while (
                whole_characters
                and start < stop
                and content[start] in _UTF8_CONTINUATION_BYTES
            ):
                start += 1
            while (
                whole_characters
                and start < stop < len(content)
                and content[stop] in _UTF8_CONTINUATION_BYTES
            ):
                stop -= 1
            parts.append(content[offset:start])
            offset = stop
        return b"".join([*parts, content[offset:]])

    def remove_from_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(contents.fill_null(b""), spans, strict=True)
        return pa.array(
            (
                remove_from_row(content.as_py(), row_spans.as_py())
                for content, row_spans in rows
            ),
            pa.binary(),
        )

    has_spans = size("spans") > 0
    content_column = col("content")
    return when(
        has_spans,
        arrow_udf(remove_from_batch, "binary")(
            when(has_spans, content_column), "spans"
        ),
    ).otherwise(content_column)


def _places(
    rows: pa.RecordBatch, indices: np.ndarray, offset: np.ndarray | int = 0
) -> dict[str, np.ndarray]:
    doc, row, start = (rows[name].to_numpy()[indices] for name in _POSITION_COLUMNS)
    return {"doc": doc, "row": row, "start": start + offset}


def _extract_anchor_keys(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_keys(pieces: pa.RecordBatch) -> pa.RecordBatch:
        runs = split_anchored_runs(pieces["content"], window, reach)
        return pa.record_batch(
            _places(pieces, runs.text) | {"key": runs.key, "anchors": runs.anchors}
        )

    for batch in filter(len, batches):
        yield pa.concat_batches(
            [
                extract_keys(batch[row_slice])
                for row_slice in iter_slices(batch["content"], _SLICE_BYTES)
            ]
        )


def _extract_excerpts(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pieces in (
            batch[row_slice]
            for row_slice in iter_slices(batch["content"], _SLICE_BYTES)
        ):
            runs = split_anchored_runs(pieces["content"], window, reach)
            keys, parts = pieces["wanted"].flatten().flatten()
            key_indices = pc.index_in(runs.key, keys)
            key, text_indices, start, stop, _ = (
                field[key_indices.is_valid().to_numpy(zero_copy_only=False)]
                for field in runs
            )
            contents = pieces["content"].to_pylist()
            excerpt_contents = pa.array(
                [
                    contents[i][lo:hi]
                    for i, lo, hi in zip(text_indices, start, stop, strict=True)
                ],
                pa.binary(),
            )
            excerpts = {
                "key": key,
                "parts": parts.take(key_indices.drop_null()),
                "content": excerpt_contents,
            }
            yield pa.record_batch(_places(pieces, text_indices, start) | excerpts)


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted excerpts into blocks without splitting a key across blocks."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = rows["key"].to_numpy()
        key_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        block_starts = key_starts[
            np.unique(
                flatten_bytes(rows["content"])[1][key_starts] // _BLOCK_BYTES,
                return_index=True,
            )[1]
        ]
        yield from (
            rows[start:stop]
            for start, stop in zip(block_starts[:-1], block_starts[1:], strict=True)
        )
        pending = [rows[block_starts[-1] :]]
    yield from pending


def _find_repeats_in_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _split_into_blocks(batches):
        # Sort at most two copies of each excerpt; further copies would give the same result as the first.
        distinct, codes = dictionary_encode(block["content"])
        copies = np.minimum(np.bincount(codes), 2)
        repeats = _find_repeated_spans(
            distinct.take(lengths_to_parent_indices(copies)), window
        ).take(lengths_to_offsets(copies)[codes])
        excerpt_indices = lengths_to_parent_indices(
            pc.list_value_length(repeats).to_numpy()
        )
        start, stop = (bound.to_numpy() for bound in repeats.flatten().flatten())
        positions = _places(block, excerpt_indices, start)
        ends = positions["start"] + stop - start
        yield pa.record_batch(
            positions | {"stop": ends, "content": pa.nulls(len(ends), pa.binary())}
        )

        salted_indices = np.flatnonzero(block["parts"].to_numpy() > 1)
        if len(
            next_pass_indices := salted_indices[
                np.unique(codes[salted_indices], return_index=True)[1]
            ]
        ):
            next_pass_columns = {
                "stop": pa.nulls(len(next_pass_indices), pa.int64()),
                "content": block["content"].take(next_pass_indices),
            }
            yield pa.record_batch(_places(block, next_pass_indices) | next_pass_columns)


def _find_repeated_spans(excerpts: pa.Array, window: int) -> pa.ListArray:
    """Return, per excerpt, the ``start, stop`` of each run of windows that occur at least twice across all excerpts."""
    data, offsets = flatten_bytes(excerpts)
    # Shift byte values up by 2 and terminate each excerpt with the sentinel 1.
    symbols = np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(symbols)
    matches = np.flatnonzero(build_lcp_array(symbols, suffix_array) >= window)

    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches - 1]] = True
    is_repeated &= np.arange(len(symbols)) + window < np.repeat(
        offsets[1:], np.diff(offsets)
    )
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    excerpt_starts = offsets[np.searchsorted(offsets, run_starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [run_starts - excerpt_starts, run_stops + window - 1 - excerpt_starts],
        ["start", "stop"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(run_starts, offsets), spans)
