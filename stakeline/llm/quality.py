"""Document-level and host-level quality filters.

A host where most documents fail a rule is unlikely to have good ones, so all of its documents are rejected. Raw failure
rates would reject a small host for one bad page, so they are first shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
)

from stakeline.llm.rows import doc_id
from stakeline.llm.texts import (
    SLICE_BYTES,
    as_bytes,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    make_struct_array,
    split_words,
    split_word_windows,
)
from stakeline.operators.joins import lookup
from stakeline.runtime import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for individual documents (word count and percentages) and for a host's failure rate."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.5
    # Cap the prior's effective sample size so that a large host's own documents dominate its estimate.
    max_prior_documents: float = 1000.0

    def failures(self) -> dict[str, Column]:
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_percent * col("n_words"),
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbol_percent * col("word_chars"),
        }


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the :func:`compute_document_metrics` columns plus ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. Documents with a null host are subject only
    to document-level rules. Duplicate rows each count towards their host. Empty input gives empty output.
    """
    doc_metrics = materialize(compute_document_metrics(docs, host, rules))
    host_results = materialize(
        evaluate_hosts(doc_metrics, rules).select(
            "host", "host_failure_rate", "host_rejected"
        )
    )
    joined = lookup(doc_metrics, host_results, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    return joined.selectExpr(
        *doc_metrics.columns,
        "host_failure_rate",
        "host_rejected",
        "NOT (failed OR host_rejected) AS kept",
    )


def compute_document_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    """Return ``doc_id``, ``host``, full-text metrics, a failure flag per rule, and ``failed`` if any flag is set.

    Words are split on ASCII whitespace; null text has none. ``word_chars`` counts their code points, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by an 8-gram
    that occurs more than once in the text. Long texts are tokenized a few megabytes at a time, but repeats can be
    any distance apart, so memory use is still about twenty bytes per word plus the distinct lines.
    """
    metrics = map_texts(
        measure_texts, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    host = col(host) if isinstance(host, str) else host
    doc_metrics = docs.select(
        doc_id(), host.cast("string").alias("host"), metrics.alias("measures")
    )
    flagged = doc_metrics.select("doc_id", "host", "measures.*").withColumns(
        rules.failures()
    )
    return flagged.withColumn("failed", expr(" OR ".join(rules.failures())))


def evaluate_hosts(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's document count, per-rule and overall failure counts, posterior mean rate and rejection flag."""
    failure_counts = [
        count_if(flag).alias(flag) for flag in (*rules.failures(), "failed")
    ]
    docs_with_host = doc_metrics.filter("host IS NOT NULL")
    host_stats = materialize(
        docs_with_host.groupBy("host").agg(
            count("*").alias("documents"), *failure_counts
        )
    )
    mean, strength = fit_beta_prior(host_stats, rules.max_prior_documents)
    rate = (col("failed") + mean * strength) / (col("documents") + strength)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame, max_strength: float) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by the beta-binomial method of moments.

    The strength is derived from the overdispersion of the rates, and is ``max_strength`` when there is none.
    """
    aggregates = [
        "count(*)",
        "sum(documents)",
        "sum(failed)",
        "sum(pow(failed, 2) / documents)",
        "sum(pow(documents, 2))",
    ]
    n_hosts, n_docs, n_failed, squared_rates, squared_sizes = host_stats.selectExpr(
        *aggregates
    ).first()
    if not n_hosts:
        return 0.0, max_strength
    mean = n_failed / n_docs
    if n_hosts in (1, n_docs) or n_failed in (0, n_docs):
        return mean, max_strength
    chi_squared = (squared_rates - n_failed * mean) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    return mean, (
        max_strength
        if correlation <= 0
        else min(max(1 / correlation - 1, 1.0), max_strength)
    )


def measure_texts(texts: pa.Array, window_bytes: int = SLICE_BYTES) -> pa.Array:
    encoded_chunks = []
    n_words, word_chars, n_symbols = np.zeros((3, len(texts)), np.int64)
    for window in split_word_windows(texts, window_bytes):
        words, text_indices = split_words(window)
        n_words += np.bincount(text_indices, minlength=len(texts))
        word_chars += np.bincount(
            text_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64)
        n_symbols += [
            len(text) - len(text.translate(None, SYMBOLS)) for text in as_bytes(window)
        ]
        encoded_chunks.append(pc.dictionary_encode(words))
    codes = (
        pa.chunked_array(encoded_chunks)
        .unify_dictionaries()
        .combine_chunks()
        .indices.to_numpy()
    )
    encoded_chunks.clear()
    return make_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=pa.array(list(map(_count_duplicate_lines, as_bytes(texts)))),
        n_repeat_words=_count_repeated_words(
            codes, lengths_to_offsets(n_words), max(window_bytes // 4, 1)
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    line_counts = Counter(
        line.removesuffix(b"\n") for line in BytesIO(text) if not line.isspace()
    )
    return line_counts.total() - len(line_counts)


def _count_repeated_words(
    codes: np.ndarray, offsets: np.ndarray, batch_size: int
) -> np.ndarray:
    """Count the words covered by windows that repeat within each text. Hash matches are verified word by word."""
    ranges = [
        (start, min(start + batch_size, len(codes)))
        for start in range(0, len(codes), batch_size)
    ]
    hashes = np.empty(len(codes), np.uint64)
    for start, stop in ranges:
        hashes[start:stop] = _hash_windows(codes, offsets, start, stop)
    duplicate_hashes = _find_duplicate_values(hashes)

    # Compare each candidate with one representative window per hash. Collisions get a new representative in the next pass.
    is_pending = np.ones(len(codes), bool)
    is_repeated = np.zeros(len(codes), bool)
    while len(duplicate_hashes) and is_pending.any():
        representative_by_hash = np.full(len(duplicate_hashes), -1)
        for start, stop in ranges:
            hash_indices = np.searchsorted(duplicate_hashes[:-1], hashes[start:stop])
            candidates = np.flatnonzero(
                is_pending[start:stop]
                & (duplicate_hashes[hash_indices] == hashes[start:stop])
            )
            text_end_indices = np.searchsorted(offsets, start + candidates, "right")
            candidates = candidates[
                start + candidates + REPEAT_WINDOW <= offsets[text_end_indices]
            ]
            hash_indices = hash_indices[candidates]
            candidates = start + candidates
            representative_by_hash[hash_indices] = np.where(
                representative_by_hash[hash_indices] < 0,
                candidates,
                representative_by_hash[hash_indices],
            )
            representatives = representative_by_hash[hash_indices]
            is_match = np.searchsorted(offsets, candidates, "right") == np.searchsorted(
                offsets, representatives, "right"
            )
            for step in range(REPEAT_WINDOW):
                is_match &= codes[candidates + step] == codes[representatives + step]
            is_duplicate = is_match & (candidates != representatives)
            is_repeated[candidates[is_duplicate]] = is_repeated[
                representatives[is_duplicate]
            ] = True
            is_pending[start:stop], is_pending[candidates] = False, ~is_match

    is_covered = is_repeated.copy()
    for step in range(1, REPEAT_WINDOW):
        is_covered[step:] |= is_repeated[:-step]
    return np.array(
        [np.count_nonzero(is_covered[start:stop]) for start, stop in pairwise(offsets)],
        np.int64,
    )


def _hash_windows(
    codes: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Hash the text index and the word window starting at each position. Windows may cross text boundaries."""
    hashes = lengths_to_parent_indices(np.diff(offsets.clip(start, stop))).view(
        np.uint64
    )
    words = np.append(codes[start : stop + REPEAT_WINDOW], [0] * REPEAT_WINDOW).view(
        np.uint64
    )
    for step in range(REPEAT_WINDOW):
        hashes = hashes * _ROLLING_BASE + words[step : step + len(hashes)]
    return hashes


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return sorted_values[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]
