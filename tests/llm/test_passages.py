"""Test suffix arrays against naive suffix sorting and passage removal against brute-force window counts."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeline.llm import passages
from stakeline.llm.anchors import split_anchored_runs
from stakeline.llm.passages import drop_repeated_passages, find_repeated_passages
from stakeline.llm.queries import repeated_passage_removals
from stakeline.llm.suffix_array import build_lcp_array, s_type_mask, build_suffix_array
from tests.llm.corpora import (
    collect_multiset,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import read_rows

RUNS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 257, 511]), st.integers(1, 15)),
    min_size=1,
    max_size=25,
)


def compute_reference_removals(docs, window):
    texts = [(doc["text"] or "").encode() for doc in docs]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for doc, text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc["doc_id"], len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def compute_reference_digests(docs):
    return Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned_bytes),
            len(spans),
            sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned_bytes in compute_reference_removals(
            docs, 400
        )
    )


def collect_removals(spark, docs, window, **limits):
    rows = find_repeated_passages(
        create_documents_df(spark, docs), window, **limits
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@given(RUNS, st.integers(1, 3))
@settings(max_examples=400, deadline=None, database=None)
def test_two_stage_suffix_sort_matches_naive_sort(runs, repeats):
    text = [symbol for symbol, length in runs for _ in range(length)] * repeats
    symbols = np.array(text, np.uint16)
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(symbols, suffix_array).tolist() == [0, *expected_lcp]
    assert s_type_mask(np.append(symbols, 0))[:-1].tolist() == [
        text[n:] < text[n + 1 :] for n in range(len(text))
    ]


@given(
    st.lists(st.text("ab", min_size=12, max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
@settings(max_examples=200, deadline=None, database=None)
def test_every_window_is_in_one_run_and_equal_windows_share_a_key(texts, anchor_range):
    key_by_window, positions = {}, []
    for key, text_index, start, stop, _ in zip(
        *split_anchored_runs(pa.array(texts), 12, anchor_range)
    ):
        assert stop - start - 11 < 2 * anchor_range
        for pos in range(start, stop - 11):
            assert (
                key_by_window.setdefault(texts[text_index][pos : pos + 12], key) == key
            )
            positions.append((text_index, pos))
    assert positions == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 11)
    ]


def test_removals_match_reference_on_sample_and_edge_case_corpora(
    spark, tiny_data, odd_folder, odd_docs
):
    for corpus_dir, docs in (
        (tiny_data, read_rows(tiny_data, "documents")),
        (odd_folder, odd_docs),
    ):
        expected = compute_reference_digests(docs)
        assert any(n_removed for _, _, n_removed, *_ in expected)
        assert (
            collect_multiset(repeated_passage_removals(spark, corpus_dir)) == expected
        )


def test_handles_window_boundaries_overlaps_and_chunking(
    spark, like_a_cluster, small_batches
):
    letters = "".join(random.Random(0).choices("abcdefghij", k=3000))
    exact = letters[:400]
    short = letters[400:799]
    halves = letters[800:1200]
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        halves[:200],
        halves[200:],
        halves,
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 5000,
        "ab" * 201,
        f"{letters[1200:1700]}-{letters[1200:1700]}",
    ]
    texts += [
        f"é{letters[2000:2398]}è",
        f"©{letters[2000:2398]}é",
        "\0" * 450 + letters[2400:],
    ]
    docs = [make_document(n, text) for n, text in enumerate(texts)]
    assert collect_removals(spark, docs, 400, chunk_bytes=150) == Counter(
        compute_reference_removals(docs, 400)
    )


def test_frequent_passage_is_split_across_blocks_without_missing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(2)
    boilerplate = generate_text(1, 30)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 30)))

    docs = [
        make_document(
            n,
            generate_noise()
            + boilerplate[: rng.choice([25, 38, 60])]
            + generate_noise(),
        )
        for n in range(150)
    ]
    docs += [make_document(200 + n, generate_text(2, 20)) for n in range(40)] + [
        make_document(None, generate_text(3, 20))
    ] * 40
    passes, original_search = [], passages._search
    monkeypatch.setattr(
        passages,
        "_search",
        lambda *args: passes.append(args[2]) or original_search(*args),
    )
    assert collect_removals(spark, docs, 40, max_excerpts=8) == Counter(
        compute_reference_removals(docs, 40)
    )
    assert passes[:3] == [32, 4, 1]


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    docs = [
        make_document(1, "1é shared passage è2"),
        make_document(2, "3© shared passage é4"),
        make_document(3, None),
    ]
    input_df = create_documents_df(spark, docs)
    cleaned_df = drop_repeated_passages(input_df, window=10)
    assert cleaned_df.columns == input_df.columns
    assert collect_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, "1éè2"), (2, "3©é4"), (3, None)]
    )


def test_rejects_max_excerpts_below_two(spark):
    with pytest.raises(ValueError, match="two excerpts"):
        find_repeated_passages(create_documents_df(spark, []), max_excerpts=1)


def test_removal_threshold_is_measured_in_bytes_not_words(spark):
    # Synthetic data: two 60-word passages of 359 and 419 bytes.
    short, long = (
        " ".join(f"{stem}{n:02}" for n in range(60)) for stem in ("abc", "wxyz")
    )
    texts = [f"1{short}1", f"2{short}2", f"3{long}3", f"4{long}4"]
    actual = collect_removals(
        spark,
        [make_document(doc_id, text) for doc_id, text in enumerate(texts, start=1)],
        passages.WINDOW,
    )
    unchanged = [(1, 361, (), texts[0].encode()), (2, 361, (), texts[1].encode())]
    assert actual == Counter(
        [*unchanged, (3, 421, ((1, 420),), b"33"), (4, 421, ((1, 420),), b"44")]
    )
