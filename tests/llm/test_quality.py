import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm import quality
from stakeline.llm.quality import (
    METRIC_COLUMNS,
    extract_host,
    fit_beta_prior,
    evaluate_quality,
    measure_texts,
)
from stakeline.llm.queries import quality_verdicts
from stakeline.runtime import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_document,
    create_documents_df,
    generate_text,
    split_words,
    write_corpus,
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_counts(spark, tmp_path, odd_docs):
    numbers = [str(n) for n in range(100)]
    texts = [
        "x " * 8,
        "x " * 9,
        "a\n \n \na\na \n\na",
        " ".join(numbers[:19]),
        " ".join(numbers[:20]),
    ]
    # Repetition threshold boundary: exactly 30 of 100 words repeated, then 30 of 99.
    texts += [
        " ".join(numbers[:85] + numbers[:15]),
        " ".join(numbers[:84] + numbers[:15]),
    ]
    docs = odd_docs + [make_document(400 + n, text) for n, text in enumerate(texts)]
    verdicts_df = quality_verdicts(spark, write_corpus(tmp_path, docs))

    expected = Counter(
        (doc["doc_id"], *compute_reference_metrics(doc["text"])) for doc in docs
    )
    assert (
        collect_multiset(verdicts_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )
    assert set(collect_multiset(verdicts_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_rejects_all_documents_from_low_quality_host_unless_sample_is_small(spark):
    host_counts = {f"good{n}": (2 + n % 5, 30) for n in range(20)} | {
        "spam": (45, 5),
        "tiny": (2, 1),
        None: (9, 1),
    }
    clean_text, docs = generate_text(1, 40), []
    for host, (n_failed, n_passed) in host_counts.items():
        docs += [
            make_document(
                len(docs) + n, clean_text if n >= n_failed else "buy", source=host
            )
            for n in range(n_failed + n_passed)
        ]
    docs.append(make_document(-1, clean_text.replace(" ", "### "), source="good0"))
    verdicts_df = evaluate_quality(create_documents_df(spark, docs))

    assert set(collect_multiset(verdicts_df.filter("host_rejected"), "host")) == {
        ("spam",)
    }
    assert collect_multiset(verdicts_df.filter("kept"), "host") == {
        (host,): n_passed
        for host, (_, n_passed) in host_counts.items()
        if host != "spam"
    }


def test_recovers_beta_prior_from_hosts_of_unequal_size(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, 3000))
    hosts_df = literal_table(
        spark,
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "documents long, failed long",
    )
    assert fit_beta_prior(hosts_df, 1000) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(spark):
    urls_df = literal_table(
        spark,
        [("https://WWW.Example.com/a?b",), ("not an address",), (None,)],
        "url string",
    )
    assert collect_multiset(urls_df.select(extract_host("url"))) == {
        ("example.com",): 1,
        (None,): 2,
    }


@pytest.mark.parametrize(
    "base",
    [quality._ROLLING_BASE, np.uint64(1)],
    ids=["usual hashes", "colliding hashes"],
)
@pytest.mark.parametrize("window_bytes", [12, 10**6])
def test_metrics_are_independent_of_window_size_and_hash_collisions(
    monkeypatch, base, window_bytes
):
    monkeypatch.setattr(quality, "_ROLLING_BASE", base)
    rng = np.random.default_rng(1)
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choice(["a ", "b\n"], size)) for size in range(0, 120, 4)
    ]
    expected = [
        dict(zip(METRIC_COLUMNS, compute_reference_metrics(text))) for text in texts
    ]
    assert measure_texts(pa.array(texts), window_bytes).to_pylist() == expected
    assert [
        measure_texts(pa.array([text]), window_bytes)[0].as_py() for text in texts
    ] == expected


def test_verdicts_use_posterior_means_matching_numerical_integration(spark, tmp_path):
    host_counts = {f"good{n}": (1 + n % 5, 20) for n in range(10)} | {
        "spam": (30, 3),
        "tiny": (2, 1),
    }
    docs = [
        make_document(n, "buy" if n < n_failed else generate_text(1, 40), source=host)
        for host, (n_failed, n_passed) in host_counts.items()
        for n in range(n_failed + n_passed)
    ]
    verdicts_df = quality_verdicts(spark, write_corpus(tmp_path, docs)).filter(
        "NOT base_failed"
    )
    hosts_df = literal_table(
        spark,
        [
            (n_failed + n_passed, n_failed)
            for n_failed, n_passed in host_counts.values()
        ],
        "documents long, failed long",
    )
    (mean, strength), rates = (
        fit_beta_prior(hosts_df, 1000),
        np.linspace(0, 1, 20_001)[1:-1],
    )
    prior = rates ** (mean * strength - 1) * (1 - rates) ** ((1 - mean) * strength - 1)
    for host, rate, is_kept in collect_multiset(
        verdicts_df, "host", "host_failure_rate", "kept"
    ):
        n_failed, n_passed = host_counts[host]
        assert rate == pytest.approx(
            np.average(
                rates, weights=prior * rates**n_failed * (1 - rates) ** n_passed
            ),
            rel=1e-3,
        )
        assert is_kept == (rate <= 0.5)
    assert collect_multiset(verdicts_df.filter("host = 'spam'"), "kept") == {
        (False,): 3
    }
