import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from stakeline.llm import packing
from stakeline.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from stakeline.llm.queries import TOKENIZER, packed_pieces
from stakeline.llm.token_counts import tokenize_with_splicing
from stakeline.llm.tokenizer import load_tokenizer, get_tokenizer_path
from stakeline.runtime import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    SYLLABLES,
    collect_multiset,
    make_document,
    create_documents_df,
    load_reference_encoder,
    generate_text,
)


def test_each_token_of_edge_case_documents_is_in_exactly_one_piece(
    spark, odd_folder, odd_docs, token_ids
):
    pieces = packed_pieces(spark, odd_folder).orderBy("sequence_id", "offset").collect()
    expected_ids = defaultdict(list)
    expected_counts = Counter()
    for doc in odd_docs:
        ids = np.array([*token_ids(doc["text"]), 2], "<u4")
        expected_ids[doc["doc_id"], len(ids)].append(ids)
        expected_counts[doc["doc_id"], len(ids)] += 1

    stream_offset, doc_offset = 0, 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            stream_offset, 4096
        ) and piece.offset + piece.length <= 4096
        assert piece.start == doc_offset
        slices = [
            ids[piece.start : piece.start + piece.length]
            for ids in expected_ids[piece.doc_id, piece.doc_tokens]
        ]
        assert piece.ids_crc32 in map(zlib.crc32, slices)
        stream_offset = stream_offset + piece.length
        doc_offset = (doc_offset + piece.length) % piece.doc_tokens
    assert doc_offset == 0
    assert (
        Counter(
            (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
        )
        == expected_counts
    )


def test_similar_documents_are_adjacent_and_sequences_preserve_tokens(
    spark, like_a_cluster, token_ids
):
    languages = list(SYLLABLES)
    docs = [
        make_document(n, generate_text(n, 150, languages[n % 4])) for n in range(120)
    ]
    pieces_df = pack_documents(
        create_documents_df(spark, docs),
        get_tokenizer_path(TOKENIZER),
        end_id=70_000,
        sequence_length=1000,
    )
    order = [
        piece.doc_id
        for piece in pieces_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    sequences = assemble_sequences(pieces_df, 9, 1000).orderBy("sequence_id").collect()

    assert sum(left % 4 == right % 4 for left, right in pairwise(order)) > 0.7 * len(
        order
    )
    stream = [token for n in order for token in (*token_ids(docs[n]["text"]), 70_000)]
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == stream + [9] * (-len(stream) % 1000)


def test_sentencepiece_packing_preserves_document_token_ids(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300, "ru")]
    encode = load_reference_encoder(SENTENCEPIECE_MODEL)
    docs_df = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    ids_by_doc = defaultdict(list)
    for piece in (
        pack_documents(
            docs_df, get_tokenizer_path(SENTENCEPIECE_MODEL), 2, sequence_length=64
        )
        .orderBy("start")
        .collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {n: [*encode(text or ""), 2] for n, text in enumerate(texts)}


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [(0, 1, 3, bytes(12)), (0, 0, 1, bytes(4)), (1, 0, 3, bytes(12))]
    pieces_df = literal_table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert {
        row.n_tokens: len(row.ids) // 4
        for row in assemble_sequences(pieces_df, 0, 16).collect()
    } == {4: 4, 3: 16}


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_duplicates_are_packed_in_separate_passes_in_hilbert_order(spark):
    docs = [
        make_document(n, generate_text(n, 40))
        for n in range(12)
        for _ in range(1 + n % 3)
    ]
    pieces_df = pack_documents(
        create_documents_df(spark, docs),
        get_tokenizer_path(TOKENIZER),
        end_id=2,
        sequence_length=64,
    )
    assert set(collect_multiset(pieces_df, "doc_id", "copy_no", "start").values()) == {
        1
    }
    first_pieces = (
        pieces_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .select("copy_no", "curve_key")
        .collect()
    )
    assert first_pieces == sorted(first_pieces) and Counter(
        row.copy_no for row in first_pieces
    ) == {0: 12, 1: 8, 2: 4}


@pytest.mark.parametrize("name", [TOKENIZER, SENTENCEPIECE_MODEL])
def test_spliced_chunks_match_full_text_tokenization(spark, name):
    tokenizer = load_tokenizer(spark, get_tokenizer_path(name))
    encode = load_reference_encoder(name)
    texts = [
        "",
        "".join(EDGE_CASE_TEXTS[1:]) * 9,
        generate_text(1, 900, "fr"),
        "東京タワーは高い。" * 300,
        "x" * 3000 + " end",
    ]
    for text in texts:
        assert tokenize_with_splicing(
            tokenizer, text, chunk_chars=200, overlap=64
        ).tolist() == encode(text)


def test_splicing_long_texts_does_not_change_packed_pieces(
    spark, odd_folder, monkeypatch
):
    expected = collect_multiset(packed_pieces(spark, odd_folder))
    monkeypatch.setattr(packing, "WHOLE_TEXT_BYTES", 300)
    assert collect_multiset(packed_pieces(spark, odd_folder)) == expected
