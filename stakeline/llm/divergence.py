"""Term distribution divergence between the sources of a corpus, using the stripes pattern (Lin and Dyer, 2010).

A stripe holds the statistics of one (language, term) key: its document frequency and its count in each source. Tasks
pre-aggregate whole documents into a hash table of stripes and flush it when it is full, so frequent terms do not skew
the shuffle. Stripes are then merged by key, and divergences are computed directly from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from stakeline.llm.texts import (
    flatten_bytes,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_slices,
    split_words,
    split_word_windows,
)
from stakeline.operators.joins import lookup
from stakeline.operators.ranking import get_top_n_per_group
from stakeline.runtime import materialize, scratch

MAX_CELLS = 1 << 20
WINDOW_BYTES = 4 << 20

# Probabilities are fixed-point integers scaled by 1e9, with additive smoothing of two per count.
_PROBABILITY_DIGITS = 9
_SMOOTHING = 2

# Sentinel term (real terms are never empty). Every document counts toward it, so its stripe lists a language's sources.
_ALL = ""
_KEY_COLUMNS = ["lang", "term"]
_STRIPE_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"
_DIVERGENCE_SCHEMA = "lang string, source string, part string, item string, value long"

# Lowercases ASCII letters, preserves non-ASCII bytes, and maps everything else to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else 0x20 for byte in range(256)
).lower()


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Compute divergences between sources of the same language, as ``lang, source, part, item, value, rank``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. For each source,
    and for the language overall, a term has the scaled probability ``p = 1 + floor(1e9 * (count + 2) / (N + 2 * V))``,
    where N is that source's or language's total count of vocabulary terms. The divergence of two probabilities is
    their triangular discrimination, ``floor((p - q) ** 2 / (p + q))``. All arithmetic uses integers.

    - Part ``pair`` has one item per other source, with the divergence summed over the vocabulary.
    - Part ``term`` has the ``top_terms`` most divergent terms that occur in the source and are overrepresented
      relative to its language.

    Rows are ranked by descending value, with ties broken by the item's UTF-8 bytes. A null ``text``, ``lang`` or
    ``source`` is treated as empty, a source without terms still gets pair rows, duplicate rows are all counted, and
    empty input returns no rows. ``max_cells`` limits the counts a task holds in memory and does not affect results. A
    stripe has at most one count per source of its language, far fewer than that language's output rows, and texts of
    any length are processed a few megabytes at a time.
    """
    with scratch(docs.sparkSession) as materialize_temp:
        stripes = materialize_temp(build_term_stripes(docs, min_documents, max_cells))
        totals = materialize_temp(
            _compute_language_totals(stripes, max(max_cells // 4, 1))
        )
        with_shard_counts = lookup(
            stripes.filter(col("term") != _ALL),
            totals.select("lang", "shards"),
            ["lang"],
        )
        sharded = with_shard_counts.withColumn(
            "shard", pmod(xxhash64("term"), "shards")
        )
        with_totals = sharded.unionByName(
            totals.withColumn("shard", expr("explode(sequence(0L, shards - 1))"))
        )
        max_shards = totals.agg(F.max("shards")).first()[0] or 1
        shards = (
            with_totals.drop("shards")
            .repartition(4 * max_shards, "lang", "shard")
            .groupBy("lang", "shard")
        )
        scores = materialize(
            shards.applyInArrow(_make_shard_scorer(top_terms), _DIVERGENCE_SCHEMA)
        )

    keys = ["lang", "source", "part"]
    order = [desc("value"), asc("item")]
    pairs = (
        scores.filter("part = 'pair'")
        .groupBy(*keys, "item")
        .agg(F.sum("value").alias("value"))
    )
    ranked_pairs = pairs.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_pairs.unionByName(
        get_top_n_per_group(
            scores.filter("part = 'term'"), keys, order, top_terms, "rank"
        )
    )


def build_term_stripes(
    docs: DataFrame,
    min_documents: int = 1,
    max_cells: int = MAX_CELLS,
    window_bytes: int = WINDOW_BYTES,
) -> DataFrame:
    """Return ``lang, term, documents, sources, counts`` for terms in at least ``min_documents`` of a language's docs.

    A term is a run of lowercased ASCII letters and non-ASCII characters. Each language also has the empty sentinel
    term, with a count of 0 for each of its sources. Long texts are processed ``window_bytes`` at a time.
    """
    columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("lang", "source", "text")
    )
    partials = docs.select(*columns).mapInArrow(
        partial(_aggregate_documents, max_cells, window_bytes), _STRIPE_SCHEMA
    )
    return (
        partials.repartition(*_KEY_COLUMNS)
        .sortWithinPartitions("term", "lang")
        .mapInArrow(partial(_merge_stripes, min_documents), _STRIPE_SCHEMA)
    )


def _compute_language_totals(stripes: DataFrame, cells_per_shard: int) -> DataFrame:
    """Return a stripe per language with V as ``documents``, each source's N, and the number of ``shards`` needed."""
    cells = stripes.selectExpr(
        "lang", "term", "posexplode(arrays_zip(sources, counts)) AS (place, cell)"
    )
    by_source = cells.groupBy("lang", "cell.sources").agg(
        F.sum("cell.counts").alias("counts"),
        count_if((col("place") == 0) & (col("term") != _ALL)).alias("terms"),
        F.count("*").alias("cells"),
    )
    by_language = by_source.groupBy("lang").agg(
        F.sum("terms").alias("documents"),
        collect_list(struct("sources", "counts")).alias("totals"),
        ceil(F.sum("cells") / cells_per_shard).alias("shards"),
    )
    return by_language.select(
        "lang",
        lit(_ALL).alias("term"),
        "documents",
        "totals.sources",
        "totals.counts",
        "shards",
    )


def _aggregate_cells(cells: Iterable[pa.Table], keys: list[str]) -> pa.Table:
    """Sum ``documents`` and ``count`` by ``keys`` using hash aggregation."""
    sums = (
        pa.concat_tables(cells)
        .group_by(keys, use_threads=False)
        .aggregate([("documents", "sum"), ("count", "sum")])
    )
    return sums.rename_columns([*keys, "documents", "count"])


def _cells_to_stripes(cells: pa.Table) -> pa.Table:
    aggregations = [("documents", "sum"), ("source", "list"), ("count", "list")]
    stripes = cells.group_by(_KEY_COLUMNS, use_threads=False).aggregate(aggregations)
    return stripes.rename_columns([*_KEY_COLUMNS, "documents", "sources", "counts"])


def _stripes_to_cells(stripes: pa.Table) -> pa.Table:
    """Invert :func:`_cells_to_stripes`, assigning each stripe's document count to its first cell."""
    lengths = pc.list_value_length(stripes["counts"]).to_numpy()
    doc_counts = np.zeros(lengths.sum(), np.int64)
    doc_counts[lengths_to_offsets(lengths)[:-1]] = stripes["documents"].to_numpy()
    lang, term = (
        stripes.select(_KEY_COLUMNS).take(lengths_to_parent_indices(lengths)).columns
    )
    source, count = (pc.list_flatten(stripes[name]) for name in ("sources", "counts"))
    return pa.table(
        {
            "lang": lang,
            "term": term,
            "source": source,
            "documents": doc_counts,
            "count": count,
        }
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace all other ASCII characters with spaces."""
    data, offsets = flatten_bytes(texts)
    content = pa.py_buffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int32)), content
    )


def _count_terms(texts: pa.Array, group_ids: np.ndarray) -> pa.Table:
    """Return ``group, term, documents, count`` for normalized texts, given each text's group id."""
    words, text_indices = split_words(texts)
    terms, codes = dictionary_encode(words)
    # Sorting by this composite key makes occurrences contiguous by group and term, and then by text.
    occurrences = np.sort(
        (group_ids[text_indices] * len(terms) + codes) * len(texts) + text_indices
    )
    cell_keys = occurrences // len(texts)
    starts = np.flatnonzero(np.diff(cell_keys, prepend=-1))
    doc_counts = np.add.reduceat(
        np.diff(occurrences, prepend=-1) > 0, starts, dtype=np.int64
    )
    group, code = np.divmod(cell_keys[starts], max(len(terms), 1))
    count = np.diff(starts, append=len(occurrences))
    return pa.table(
        {
            "group": group,
            "term": terms.take(code),
            "documents": doc_counts,
            "count": count,
        }
    )


def _count_document_terms(docs: pa.RecordBatch, window_bytes: int) -> pa.Table:
    keys = (
        dictionary_encode(docs["lang"])[1] * len(docs)
        + dictionary_encode(docs["source"])[1]
    )
    _, first_indices, group_ids, sizes = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    normalized = _normalize_texts(docs["text"])
    if len(docs) > 1:
        counts = _count_terms(normalized, group_ids)
    else:
        counts = _count_terms(pa.array([""]), group_ids)
        for window in split_word_windows(normalized, window_bytes):
            counts = _aggregate_cells(
                [counts, _count_terms(window, group_ids)], ["group", "term"]
            )
        counts = counts.set_column(
            2, "documents", pa.array(np.ones(len(counts), np.int64))
        )
    sentinels = [
        np.arange(len(sizes)),
        pa.repeat(_ALL, len(sizes)),
        sizes,
        np.zeros_like(sizes),
    ]
    group, term, doc_counts, count = pa.concat_tables(
        [counts, pa.table(sentinels, counts.schema.names)]
    ).columns
    lang, source = (
        docs[name].take(first_indices[group.to_numpy()]) for name in ("lang", "source")
    )
    return pa.table(
        {
            "lang": lang,
            "term": term,
            "source": source,
            "documents": doc_counts,
            "count": count,
        }
    )


def _aggregate_documents(
    max_cells: int, window_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"], window_bytes):
            buffer.append(_count_document_terms(batch[row_slice], window_bytes))
            if sum(map(len, buffer)) >= max_cells:
                buffer = [_aggregate_cells(buffer, [*_KEY_COLUMNS, "source"])]
                if 2 * len(buffer[0]) >= max_cells:
                    yield from _cells_to_stripes(buffer.pop()).to_batches()
    if buffer:
        yield from _cells_to_stripes(
            _aggregate_cells(buffer, [*_KEY_COLUMNS, "source"])
        ).to_batches()


def _merge_stripes(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge stripes sorted by key. Each batch's last stripe is buffered, as its key may continue in the next batch."""

    def drop_rare_terms(stripes: pa.Table) -> list[pa.RecordBatch]:
        is_frequent = pc.greater_equal(stripes["documents"], min_documents)
        return stripes.filter(
            pc.or_(is_frequent, pc.equal(stripes["term"], _ALL))
        ).to_batches()

    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        merged = _cells_to_stripes(
            _aggregate_cells(
                map(_stripes_to_cells, [*pending, pa.table(batch)]),
                [*_KEY_COLUMNS, "source"],
            )
        )
        is_last_key = pc.and_(
            *(pc.equal(merged[name], batch[name][-1]) for name in _KEY_COLUMNS)
        )
        pending = [merged.filter(is_last_key)]
        yield from drop_rare_terms(merged.filter(pc.invert(is_last_key)))
    for stripe in pending:
        yield from drop_rare_terms(stripe)


def smoothed_probabilities(
    counts: np.ndarray, denominators: np.ndarray | int
) -> np.ndarray:
    """Compute ``1 + floor(1e9 * (count + 2) / denominator)`` by long division; exact for denominators up to 9e17."""
    quotient, remainder = np.divmod(counts + _SMOOTHING, denominators)
    for _ in range(_PROBABILITY_DIGITS):
        digit, remainder = np.divmod(remainder * 10, denominators)
        quotient = quotient * 10 + digit
    return quotient + 1


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _make_shard_scorer(top_terms: int):
    def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = (
            pa.Table.from_batches(batches)
            .sort_by("term")
            .combine_chunks()
            .to_batches()[0]
        )
        return _compute_partial_divergences(shard[:1], shard[1:], top_terms)

    return score_shard


def _compute_partial_divergences(
    totals: pa.RecordBatch, stripes: pa.RecordBatch, top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial pairwise divergences and top terms for one language shard, sorted by term."""
    sources = totals["sources"].flatten()
    source_totals = totals["counts"].flatten().to_numpy()
    smoothing = max(_SMOOTHING * totals["documents"][0].as_py(), 1)
    lengths = pc.list_value_length(stripes["counts"]).to_numpy()
    term_ids = lengths_to_parent_indices(lengths)
    counts = stripes["counts"].flatten().to_numpy()
    source_ids = pc.index_in(stripes["sources"].flatten(), sources).to_numpy()
    p_seen = smoothed_probabilities(counts, source_totals[source_ids] + smoothing)
    p_unseen = smoothed_probabilities(
        np.zeros_like(source_totals), source_totals + smoothing
    )
    p_lang = smoothed_probabilities(
        np.add.reduceat(counts, lengths_to_offsets(lengths)[:-1]),
        source_totals.sum() + smoothing,
    )

    def build_batch(
        source_id: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        labels = (
            pa.repeat(label, len(items))
            for label in (totals["lang"][0], sources[source_id], part)
        )
        return pa.record_batch(
            [*labels, items, values], ["lang", "source", "part", "item", "value"]
        )

    for source_id in range(len(sources)):
        source_terms = term_ids[source_ids == source_id]
        p = np.full(len(stripes), p_unseen[source_id])
        p[source_terms] = p_seen[source_ids == source_id]
        # Start by treating every term as unseen in the other sources, then correct for their nonzero counts.
        sums = np.zeros_like(source_totals)
        for probability, num_terms in zip(
            *np.unique(p, return_counts=True), strict=True
        ):
            sums += num_terms * _triangular_discrimination(probability, p_unseen)
        np.add.at(
            sums,
            source_ids,
            _triangular_discrimination(p[term_ids], p_seen)
            - _triangular_discrimination(p[term_ids], p_unseen[source_ids]),
        )
        other_ids = np.delete(np.arange(len(sources)), source_id)
        yield build_batch(source_id, "pair", sources.take(other_ids), sums[other_ids])

        overrepresented = source_terms[p[source_terms] > p_lang[source_terms]]
        values = _triangular_discrimination(p[overrepresented], p_lang[overrepresented])
        top_indices = np.argsort(-values, kind="stable")[:top_terms]
        yield build_batch(
            source_id,
            "term",
            stripes["term"].take(overrepresented[top_indices]),
            values[top_indices],
        )
