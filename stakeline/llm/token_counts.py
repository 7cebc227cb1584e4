"""Exact token counts for documents of any length, using overlap resynchronization.

Tokenizing a text uses one core and about a hundred times the text's size in memory, so long documents are split into
overlapping chunks that are encoded in separate tasks. Tokens near a chunk's edges may be wrong, so adjacent chunks are
spliced at a stable boundary inside their overlap. A boundary is stable when:

- Both chunks start a pre-token at that offset. Merges never cross a pre-token boundary, and pre-tokenization is
  deterministic from a given offset in the same text. For SentencePiece, no piece contains the character pair that
  spans the boundary.
- It is far enough from both chunk edges to be unaffected by a special token or the pre-tokenizer's lookahead.
- Both chunks have the same token ids around it, which rules out a split that changed character normalization.

If two adjacent chunks have no stable boundary, the document is retried with a larger overlap.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id
from xxhash import xxh64_intdigest

from stakeline.llm.rows import doc_id
from stakeline.llm.texts import map_texts, iter_slices
from stakeline.llm.tokenizer import (
    TOKENIZER_SLICE_BYTES,
    BroadcastTokenizer,
    Tokens,
    load_tokenizer,
)
from stakeline.runtime import estimated_bytes, materialize, scratch, union_all

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_OVERLAP_GROWTH_FACTOR = 4
_BOUNDARY_CONTEXT_TOKENS = 4
_LOOK_AHEAD = 4
_CHUNKS_PER_BATCH = 64
# Keep tasks small, because encoding with offsets is far more expensive than the input size suggests.
_TASK_BYTES = 1 << 20

_CHUNK_POSITION_SCHEMA = "key long, doc_id long, n_bytes long, start long"
_CHUNK_POSITION_FIELDS = [
    (name, pa.int64()) for name in ("key", "doc_id", "n_bytes", "start")
]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Count tokens and return ``doc_id, n_bytes, n_tokens, n_chunks, overlap_chars`` for every row.

    ``n_tokens`` matches the tokenizer library's count for the whole text, with no special tokens added and default
    handling of any that appear in the text. ``n_chunks`` and ``overlap_chars`` report the chunking used; a text that
    fits in one chunk has no overlap. Null texts are treated as empty, duplicate rows and ids are counted separately,
    and empty input produces empty output.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    texts_df = docs.select(
        doc_id(), expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"), "text"
    )
    n_tokens = map_texts(
        lambda batch: pa.array(list(map(len, tokenizer.ids(batch)))),
        "long",
        TOKENIZER_SLICE_BYTES,
    )
    short_docs = texts_df.filter(f"n_bytes <= {chunk_chars}").withColumn(
        "n_tokens", n_tokens
    )
    result_dfs = [
        short_docs.selectExpr(
            "doc_id", "n_bytes", "n_tokens", "1L AS n_chunks", "0L AS overlap_chars"
        )
    ]

    with scratch(docs.sparkSession) as keep:
        long_docs = keep(
            texts_df.filter(f"n_bytes > {chunk_chars}").withColumn(
                "key", monotonically_increasing_id()
            )
        )
        pending_docs, num_partitions = (
            long_docs,
            1 + estimated_bytes(long_docs) // _TASK_BYTES,
        )
        while True:
            counts_df = materialize(
                _merge_chunk_counts(
                    _encode_in_chunks(
                        pending_docs,
                        tokenizer,
                        chunk_chars,
                        overlap_chars,
                        num_partitions,
                    )
                )
            )
            aligned_df, unaligned_df = counts_df.filter("is_aligned"), counts_df.filter(
                "NOT is_aligned"
            )
            result_dfs.append(
                aligned_df.drop("key", "is_aligned").withColumn(
                    "overlap_chars", lit(overlap_chars)
                )
            )
            if unaligned_df.isEmpty():
                return union_all(result_dfs)
            pending_docs = long_docs.join(unaligned_df, "key", "left_semi")
            overlap_chars *= _OVERLAP_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)


def tokenize_with_splicing(
    tokenizer: BroadcastTokenizer,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> np.ndarray:
    """Return the token ids of one text, encoding one chunk at a time and splicing the results within a single task."""
    id_segments = []
    ids = np.zeros(0, np.uint32)
    tail = None
    start_token = 0
    for start in range(0, max(len(text) - overlap, 1), chunk_chars):
        next_ids, head, next_tail = _encode_chunk(
            tokenizer, text[start : start + chunk_chars + overlap], overlap
        )
        if tail is not None:
            if (boundary_key := next(filter(head.__contains__, tail), None)) is None:
                return tokenize_with_splicing(
                    tokenizer,
                    text,
                    max(chunk_chars, 2 * _OVERLAP_GROWTH_FACTOR * overlap),
                    _OVERLAP_GROWTH_FACTOR * overlap,
                )
            id_segments.append(ids[start_token : tail[boundary_key]])
            start_token = head[boundary_key]
        ids = np.array(next_ids, np.uint32)
        tail = next_tail
    return np.concatenate([*id_segments, ids[start_token:]])


def _encode_in_chunks(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    chunk_chars: int,
    overlap: int,
    num_partitions: int,
) -> DataFrame:
    chunks = docs.mapInArrow(
        partial(_split_into_chunks, chunk_chars=chunk_chars, overlap=overlap),
        f"{_CHUNK_POSITION_SCHEMA}, text string",
    )
    return chunks.repartition(num_partitions, "key", "start").mapInArrow(
        partial(_encode, tokenizer=tokenizer, overlap=overlap),
        f"{_CHUNK_POSITION_SCHEMA}, tokens long, head map<long, long>, tail map<long, long>",
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk token counts per document without double-counting overlaps.

    Each chunk contributes its tokens up to the boundary shared with the next chunk, minus the next chunk's tokens
    before that boundary.
    """
    return (
        chunks.withColumn(
            "next_head", expr("lead(head) OVER (PARTITION BY key ORDER BY start)")
        )
        .withColumn(
            "seam", expr("get(array_intersect(map_keys(tail), map_keys(next_head)), 0)")
        )
        .withColumn(
            "share", expr("if(next_head IS NULL, tokens, tail[seam] - next_head[seam])")
        )
        .groupBy("key", "doc_id", "n_bytes")
        .agg(
            F.sum("share").alias("n_tokens"),
            count("*").alias("n_chunks"),
            expr("count(share) = count(*) AS is_aligned"),
        )
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    docs = (
        doc
        for batch in batches
        for row_slice in iter_slices(batch["text"])
        for doc in batch[row_slice].to_pylist()
    )
    chunks = (
        doc
        | {"start": start, "text": doc["text"][start : start + chunk_chars + overlap]}
        for doc in docs
        for start in range(0, max(len(doc["text"]) - overlap, 1), chunk_chars)
    )
    for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            list(chunk_batch),
            pa.schema([*_CHUNK_POSITION_FIELDS, ("text", pa.string())]),
        )


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: BroadcastTokenizer, overlap: int
) -> Iterator[pa.RecordBatch]:
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    schema = pa.schema(
        [
            *_CHUNK_POSITION_FIELDS,
            ("tokens", pa.int64()),
            ("head", boundary_map_type),
            ("tail", boundary_map_type),
        ]
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            chunks = batch[row_slice].to_pylist()
            for chunk in chunks:
                ids, chunk["head"], chunk["tail"] = _encode_chunk(
                    tokenizer, chunk["text"], overlap
                )
                chunk["tokens"] = len(ids)
            yield pa.RecordBatch.from_pylist(chunks, schema)


def _encode_chunk(
    tokenizer: BroadcastTokenizer, text: str, overlap: int
) -> tuple[list[int], dict, dict]:
    """Return a chunk's token ids and the :func:`_find_stable_boundaries` maps for its leading and trailing overlaps."""
    tokens = tokenizer.with_offsets(text)
    margin = _LOOK_AHEAD + tokenizer.longest_special
    spans = [
        (margin, overlap - margin),
        (len(text) - overlap + margin, len(text) - margin),
    ]
    return tokens.ids, *_find_stable_boundaries(tokens, spans)


def _find_stable_boundaries(
    tokens: Tokens, spans: list[tuple[int, int]]
) -> Iterator[dict[int, int]]:
    """For each character span, yield a map from its pre-token boundaries to the number of tokens before each.

    A boundary is keyed by a hash of its offset in the span and the surrounding token ids, so adjacent chunks share a
    key only if they agree on that boundary.
    """
    ids, offsets, starts_unit = tokens
    for span_start, span_end in spans:
        boundaries = {}
        for index in range(
            max(bisect_left(offsets, (span_start, 0)), _BOUNDARY_CONTEXT_TOKENS),
            bisect_left(offsets, (span_end, 0)),
        ):
            start = offsets[index][0]
            if (
                starts_unit(index)
                and max(span_start, offsets[index - 1][1]) <= start < span_end
            ):
                context = array(
                    "q",
                    [
                        start - span_start,
                        *ids[
                            index
                            - _BOUNDARY_CONTEXT_TOKENS : index
                            + _BOUNDARY_CONTEXT_TOKENS
                        ],
                    ],
                )
                boundaries[xxh64_intdigest(context) >> 1] = index
        yield boundaries
