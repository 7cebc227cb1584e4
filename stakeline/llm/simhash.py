"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment differs
in at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard, so candidate pairs can
be found with an equi-join. For ``k = 3`` this gives 31-bit join keys, versus only 16 bits with four exact segments.

A signature is a ``mask`` and the fingerprint ``bits`` it selects. Fingerprints with the same signature form a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_digest

from stakeline.llm.rows import doc_id, row_hash, replicate_documents
from stakeline.llm.texts import SLICE_BYTES, as_bytes, map_texts, split_word_windows
from stakeline.operators.graphs import connected_components
from stakeline.operators.joins import lookup
from stakeline.runtime import Materializer, materialize, scratch, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 256

_HASH_SEED = 42
_SIGNATURE_COLUMNS = ["bits", "mask"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, row_hash, fingerprint, component_id, is_first`` for every row.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the document's connected component. ``is_first`` flags the document with that id, or just one text
    if several share the id. ``max_bucket_size`` only controls when a bucket is split and does not affect recall.

    Null texts and texts without words get fingerprint 0 and are matched normally. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Duplicate rows get identical results, and empty
    input produces empty output. Long texts are hashed in windows of a few megabytes, with trailing words carried over
    to the next window.
    """
    with scratch(docs.sparkSession) as keep:
        fingerprint = map_texts(
            partial(fingerprints, shingle_words=shingle_words), "long"
        ).alias("fingerprint")
        hashed_df = keep(docs.select(doc_id(), row_hash(), fingerprint))
        sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row_hash")
        # Deduplicate by fingerprint so that later stages process exact duplicates as a single row.
        distinct_df = keep(
            hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = find_spanning_edges(
            distinct_df.select("fingerprint"), max_distance, max_bucket_size, keep
        )
        components = keep(
            connected_components(edges)
            .toDF("fingerprint", "component")
            .join(distinct_df, "fingerprint")
        )
        representatives = components.groupBy("component").agg(
            F.min("first").alias("first")
        )
        component_labels = lookup(
            components.drop("first"),
            representatives,
            ["component"],
            no_larger_than=components,
        ).drop("component")
        labels = keep(
            distinct_df.unionByName(component_labels)
            .groupBy("fingerprint")
            .agg(F.min("first").alias("first"))
        )
        return materialize(
            lookup(hashed_df, labels, ["fingerprint"]).select(
                *hashed_df.columns,
                col("first.doc_id").alias("component_id"),
                (col("first") == sort_key).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` component, choosing the smallest id."""
    representatives = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    return replicate_documents(
        docs, representatives.select("doc_id", "row_hash").distinct(), lit(1)
    )


def fingerprints(
    texts: pa.Array, shingle_words: int, window_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    A shingle is ``shingle_words`` consecutive words (all words for shorter texts), ASCII-lowercased and joined with
    single spaces.
    """
    windows = split_word_windows(texts, window_bytes)
    carryover = []
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros(len(texts), np.int64)
    for window in windows:
        is_last = window is windows[-1]
        for row, text in enumerate(as_bytes(window)):
            words = carryover + text.lower().split()
            width = (
                min(shingle_words, len(words))
                if is_last and not shingle_counts[row]
                else shingle_words
            )
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            hashes = np.frombuffer(
                b"".join(map(xxh64_digest, shingles, repeat(_HASH_SEED))), np.uint8
            )
            bit_counts[row] += (
                np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
            )
            shingle_counts[row] += len(hashes) // 8
            carryover = (
                [] if is_last else words[max(len(words) - shingle_words + 1, 0) :]
            )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None])
        .view(">i8")
        .astype(np.int64)
    )


def segment_masks(max_distance: int) -> list[int]:
    """Return the bitmask of each segment as a signed 64-bit integer."""
    segments = np.array_split(1 << np.arange(64, dtype=np.int64), max_distance // 2 + 1)
    return [int(np.bitwise_or.reduce(segment)) for segment in segments]


def variant_masks(max_distance: int) -> list[int]:
    """Return every deletion-variant mask, formed by clearing one bit of a segment mask."""
    wildcards = (1 << np.arange(64, dtype=np.int64)).tolist()
    return [
        segment ^ bit
        for segment in segment_masks(max_distance)
        for bit in wildcards
        if segment & bit
    ]


def find_shared_variants(
    distinct_df: DataFrame, max_distance: int, keep: Materializer
) -> DataFrame:
    """Return ``fingerprint, bits, mask, members`` for variants shared by multiple fingerprints in ``distinct_df``.

    Variants are generated from distinct segment values. A bucket has at most two of these, one per value of the
    wildcard bit, so variants are shuffled once and without skew. Fingerprints are then joined only to the shared
    variants, using a join that spreads hot segment keys across tasks.
    """
    segments = _build_index(distinct_df, _long_array(segment_masks(max_distance))).toDF(
        "fingerprint", "segment", "value"
    )
    segment_counts = segments.groupBy("segment", "value").count()
    variants = segment_counts.withColumn(
        "mask", explode(_long_array(variant_masks(max_distance)))
    ).filter("mask & ~segment = 0")
    buckets = variants.groupBy("segment", "mask", expr("value & mask AS bits")).agg(
        F.sum("count").alias("members")
    )
    segment_values = expr("explode(array(bits, bits | (segment ^ mask)))")
    by_segment = (
        buckets.filter("members > 1")
        .withColumn("value", segment_values)
        .groupBy("segment", "value")
    )
    shared_buckets = keep(
        by_segment.agg(
            collect_list(struct(*_SIGNATURE_COLUMNS, "members")).alias("buckets")
        )
    )
    return lookup(segments, shared_buckets, ["segment", "value"]).select(
        "fingerprint", inline("buckets")
    )


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, max_bucket_size: int, keep: Materializer
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    Buckets larger than ``max_bucket_size`` are not compared pairwise. They are reindexed with longer signatures until
    no oversized bucket remains.
    """
    size_limit = max(max_bucket_size, 2**max_distance)
    candidates = keep(find_shared_variants(distinct_df, max_distance, keep))
    edge_dfs = []
    while True:
        edge_dfs.append(
            _verify_candidates(
                candidates.filter(f"members <= {size_limit}"), max_distance
            )
        )
        oversized_df = candidates.filter(f"members > {size_limit}")
        if oversized_df.isEmpty():
            # Materialize before the shuffle, because a retried task may produce a different spanning forest.
            return keep(
                union_all(edge_dfs).mapInArrow(_build_spanning_forest, "a long, b long")
            ).distinct()
        entries = keep(_split_oversized_buckets(oversized_df, max_distance))
        buckets = (
            entries.groupBy(*_SIGNATURE_COLUMNS)
            .agg(count("*").alias("members"))
            .filter("members > 1")
        )
        candidates = keep(
            lookup(entries, buckets, _SIGNATURE_COLUMNS, no_larger_than=entries)
        )


def _long_array(values: list[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


def _build_index(df: DataFrame, masks: Column) -> DataFrame:
    return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "bits", expr("fingerprint & mask")
    )


def _split_oversized_buckets(oversized_df: DataFrame, max_distance: int) -> DataFrame:
    """Reindex each bucket by assigning its varying bits round-robin to ``max_distance + 1`` bands.

    Fingerprints within ``max_distance`` of each other match exactly on at least one band.
    """
    num_bands = max_distance + 1
    in_band = f"getbit(varying, place) = 1 AND bit_count(shiftrightunsigned(varying, place)) % {num_bands} = hand"
    add_bit = f"(mask, place) -> mask | if({in_band}, shiftleft(1L, place), 0L)"
    masks = (
        oversized_df.groupBy(*_SIGNATURE_COLUMNS)
        .agg(expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"))
        .selectExpr(
            *_SIGNATURE_COLUMNS,
            f"transform(sequence(0, {max_distance}), hand -> aggregate(sequence(0, 63), ~varying, {add_bit})) AS masks",
        )
    )
    return _build_index(
        lookup(oversized_df, masks, _SIGNATURE_COLUMNS, no_larger_than=oversized_df),
        col("masks"),
    ).distinct()


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Match each ``fingerprint`` to the smaller ones in its bucket within ``max_distance``, returned as ``near``."""
    index = candidates.groupBy(*_SIGNATURE_COLUMNS).agg(
        collect_list("fingerprint").alias("bucket")
    )
    neighbors_expr = f"filter(bucket, other -> other < fingerprint AND bit_count(other ^ fingerprint) <= {max_distance})"
    return (
        candidates.join(index, _SIGNATURE_COLUMNS)
        .selectExpr("fingerprint", f"{neighbors_expr} AS near")
        .filter("size(near) > 0")
    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, emitting an edge from each component's smallest fingerprint to every other one."""
    for batch in batches:
        parents: dict[int, int] = {}
        for fingerprint, neighbors in zip(
            batch["fingerprint"].to_pylist(), batch["near"].to_pylist(), strict=True
        ):
            roots = {_find_root(parents, node) for node in (fingerprint, *neighbors)}
            min_root = min(roots)
            parents.update(dict.fromkeys(roots - {min_root}, min_root))
        edges = {
            "a": [_find_root(parents, node) for node in parents],
            "b": list(parents),
        }
        yield pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in edges.items()}
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        grandparent = parents.get(parents[node], parents[node])
        parents[node] = grandparent
        node = grandparent
    return node
