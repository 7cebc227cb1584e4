"""Test source divergences against pure Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np

from stakeline.llm.divergence import (
    smoothed_probabilities,
    compute_source_divergences,
    build_term_stripes,
)
from stakeline.llm.queries import SOURCE_DIVERGENCE_AUDIT_SQL, source_divergence_audit
from tests.llm.corpora import (
    ascii_lower,
    collect_multiset,
    make_document,
    create_documents_df,
)


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_reference_counts(docs):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for doc in docs:
        doc_freqs[doc["lang"] or ""].update(set(extract_terms(doc["text"])))
        term_counts[doc["lang"] or ""][doc["source"] or ""].update(
            extract_terms(doc["text"])
        )
    return doc_freqs, term_counts


def compute_reference_divergences(docs, min_doc_freq=10):
    def compute_probabilities(counts, vocabulary):
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def compute_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    rows, (doc_freqs, term_counts) = Counter(), compute_reference_counts(docs)
    for lang, by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_doc_freq]
        baseline = compute_probabilities(sum(by_source.values(), Counter()), vocabulary)
        source_probs = {
            source: compute_probabilities(counts, vocabulary)
            for source, counts in by_source.items()
        }
        for source, p in source_probs.items():
            pair_scores = {
                other: sum(compute_divergence(p[t], q[t]) for t in vocabulary)
                for other, q in source_probs.items()
                if other != source
            }
            term_scores = {
                t: compute_divergence(p[t], baseline[t])
                for t in vocabulary
                if by_source[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, 10),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                rows.update(
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )
    return rows


def test_audit_matches_sql_and_python_references(
    spark, small_data, odd_folder, odd_docs
):
    for data_dir in (small_data, odd_folder):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            expected = Counter(connection.sql(SOURCE_DIVERGENCE_AUDIT_SQL).fetchall())
        assert collect_multiset(source_divergence_audit(spark, data_dir)) == expected
    assert expected == compute_reference_divergences(odd_docs)


def test_spilling_and_sharding_do_not_affect_results(
    spark, odd_docs, small_batches, like_a_cluster
):
    docs = [
        *odd_docs,
        make_document(300, "123", "en", "numbers only"),
        make_document(301, "tie knot", "xx", "alone"),
    ]
    docs += [
        make_document(310 + n, "zz 😀 � aa" if n % 2 else "other", "yy", str(n % 2))
        for n in range(8)
    ]
    assert collect_multiset(
        compute_source_divergences(create_documents_df(spark, docs), 3, max_cells=200)
    ) == compute_reference_divergences(docs, 3)


def test_long_text_split_into_windows_counts_as_one_document(spark, odd_docs):
    doc_freqs, term_counts = compute_reference_counts(odd_docs)
    stripes = (
        build_term_stripes(create_documents_df(spark, odd_docs), window_bytes=300)
        .filter("term != ''")
        .collect()
    )
    assert len(stripes) == sum(map(len, doc_freqs.values()))
    for lang, term, n_documents, sources, occurrences in stripes:
        assert n_documents == doc_freqs[lang][term]
        assert dict(zip(sources, occurrences)) == {
            source: counts[term]
            for source, counts in term_counts[lang].items()
            if counts[term]
        }


def test_smoothed_probabilities_are_exact_when_product_overflows_int64():
    counts = [0, 10**10, 10**14 + 7, 3 * 10**16 - 1]
    total = 3 * 10**16 + 1
    assert smoothed_probabilities(np.array(counts), total).tolist() == [
        1 + 10**9 * (count + 2) // total for count in counts
    ]
