import random
from collections import Counter

import pyarrow as pa
import pytest

from stakeline.llm.queries import TOKENIZER, token_counts
from stakeline.llm.token_counts import count_tokens
from stakeline.llm.tokenizer import load_tokenizer, get_tokenizer_path
from tests.llm.corpora import (
    SENTENCEPIECE_MODEL,
    collect_multiset,
    make_document,
    create_documents_df,
    load_reference_encoder,
    generate_text,
)

# Synthetic fragments that exercise edge cases in chunking and word splitting.
FRAGMENTS = [
    "the",
    "Tion",
    "ÉTÉ",
    "ß",
    "İ",
    "J",
    "'s",
    "'",
    "ll",
    ".",
    "!?",
    ",",
    "7",
    "😀",
    "東京",
    "\u0301",
    "\u030c",
]
FRAGMENTS += [
    "\u1100",
    "\u1161",
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "<|endoftext|>",
]
FRAGMENTS += ["<|", "|>", "<|ENDOFTEXT|>"]


def generate_random_text(seed, n_fragments):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


def test_edge_case_token_counts_match_reference_tokenizer(
    spark, odd_folder, odd_docs, token_ids
):
    counts_df = token_counts(spark, odd_folder)
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), len(token_ids(doc["text"])))
        for doc in odd_docs
    ]
    assert collect_multiset(counts_df.drop("n_chunks")) == Counter(
        (*row, row[2] > 2048) for row in expected
    )
    assert counts_df.filter("doc_id = 200").first().n_chunks > 1


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", SENTENCEPIECE_MODEL])
def test_spliced_token_counts_are_exact_and_overlap_grows_when_needed(spark, name):
    texts = [generate_random_text(seed, 600) for seed in range(60)] + [
        generate_text(1, 2000),
        "x" * 257,
        "é" * 200,
    ]
    texts += [
        generate_text(2, 100) + "abc" * 400 + generate_text(3, 100),
        "a" + " " * 900 + "b",
        "e" + "\u0301" * 700 + " end",
    ]
    texts += ["\U00020000\u0e5b" * 300, "=" * 1001 + "-" * 999]
    docs = [make_document(n, text) for n, text in enumerate(texts)] + [
        make_document(60, texts[60]),
        make_document(None, texts[0]),
    ]
    counts = count_tokens(
        create_documents_df(spark, docs),
        get_tokenizer_path(name),
        chunk_chars=256,
        overlap_chars=80,
    ).collect()

    encode = load_reference_encoder(name)
    assert Counter((row.doc_id, row.n_tokens) for row in counts) == Counter(
        (doc["doc_id"], len(encode(doc["text"]))) for doc in docs
    )
    overlaps = {row.doc_id: row.overlap_chars for row in counts}
    assert overlaps[60] == 80 and overlaps[63] > 80


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = load_tokenizer(spark, get_tokenizer_path(name))
    for texts in (
        [generate_random_text(seed, 30) for seed in range(3000)],
        ["", " "],
        ["A#$", "it's*", 'b")'],
    ):
        expected = [tokenizer.with_offsets(text).ids for text in texts]
        assert [ids.tolist() for ids in tokenizer.ids(pa.array(texts))] == expected
