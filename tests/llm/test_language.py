import zlib
from collections import Counter
from functools import cache
from hashlib import shake_128
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm.language import (
    bundle_trigram_vectors,
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from stakeline.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_multiset,
    make_document,
    create_documents_df,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="module")
def profiles(spark):
    docs = [
        make_document(n, generate_text(n, 300, language), language)
        for n, language in enumerate(list(SYLLABLES) * 3)
    ]
    return fit_language_profiles(create_documents_df(spark, docs))


def test_edge_case_rows_are_classified_as_known_language_or_undetermined(
    spark, odd_folder, odd_docs
):
    rows = document_languages(spark, odd_folder).collect()
    ids_without_letters = Counter(
        doc["doc_id"]
        for doc in odd_docs
        if not any(map(str.isalpha, doc["text"] or ""))
    )
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in odd_docs
        if doc["lang"] and doc["doc_id"] is not None
    }

    assert Counter(row.doc_id for row in rows) == Counter(
        doc["doc_id"] for doc in odd_docs
    )
    assert (
        Counter(row.doc_id for row in rows if row.lang_pred == "und" and row.score == 0)
        == ids_without_letters
    )
    assert all(
        row.lang_pred == true_labels[row.doc_id]
        for row in rows
        if row.doc_id in true_labels
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred in (*SYLLABLES, "und") for row in rows
    )


def test_held_out_accuracy_meets_threshold(spark, small_data):
    predictions_df = (
        document_languages(spark, small_data)
        .filter("held_out")
        .join(read_table(spark, small_data), "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in range(40)}
    languages = {n: "ru" if held_out else "en" for n, held_out in is_held_out.items()}
    docs = [
        make_document(n, generate_text(n, 50, language), language)
        for n, language in languages.items()
    ]
    predictions_df = document_languages(spark, write_corpus(tmp_path, docs))
    assert set(collect_multiset(predictions_df, "doc_id", "held_out", "lang_pred")) == {
        (n, held_out, "en") for n, held_out in is_held_out.items()
    }


def test_scores_full_text_and_breaks_ties_alphabetically(spark, profiles):
    mostly_german = make_document(
        1, generate_text(1, 2000, "en") + " " + generate_text(2, 40_000, "de")
    )
    assert (
        identify_languages(create_documents_df(spark, [mostly_german]), profiles)
        .first()
        .lang_pred
        == "de"
    )

    tied_df = create_documents_df(
        spark,
        [make_document(1, "same words", "zz"), make_document(2, "Same, words!", "aa")],
    )
    assert collect_multiset(
        identify_languages(tied_df, fit_language_profiles(tied_df))
    ) == {(1, "aa", 1.0): 1, (2, "aa", 1.0): 1}


def test_filter_keeps_requested_languages_and_preserves_columns(spark, profiles):
    texts = [
        generate_text(1, 5, "en"),
        generate_text(2, 50, "de"),
        generate_text(3, 50, "fr"),
        "1234 ***",
        None,
        "ξψω ζθλ",
    ]
    docs_df = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    assert filter_by_language(docs_df, profiles).columns == docs_df.columns
    assert set(collect_multiset(filter_by_language(docs_df, profiles), "doc_id")) == {
        (0,),
        (1,),
        (2,),
    }
    assert set(
        collect_multiset(filter_by_language(docs_df, profiles, wanted=["de"]), "doc_id")
    ) == {(1,)}


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = create_documents_df(
        spark,
        [
            make_document(n, text, lang=None)
            for n, text in enumerate(["words", "123", None])
        ],
    )
    empty_profiles = fit_language_profiles(docs_df)
    assert collect_multiset(
        identify_languages(docs_df, empty_profiles), "lang_pred", "score"
    ) == {("und", 0): 3}
    assert collect_multiset(filter_by_language(docs_df, empty_profiles), "doc_id") == {
        (0,): 1
    }


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            create_documents_df(
                spark, [make_document(n, "text", f"l{n}") for n in range(3)]
            ),
            max_languages=2,
        )


def test_trigram_vectors_are_nearly_orthogonal_even_with_the_same_letters():
    trigrams = np.array(
        [
            ord(a) << 42 | ord(b) << 21 | ord(c)
            for a, b, c in "abc cba bac aab abb aaa".split()
        ]
    )
    vectors = bundle_trigram_vectors(trigrams, np.eye(6), 2048)
    assert set(vectors.ravel()) == {-1, 1}
    assert vectors @ vectors.T / 2048 == pytest.approx(np.eye(6), abs=0.1)


@cache
def letter_vector(letter):
    return 1 - 2 * np.unpackbits(
        np.frombuffer(shake_128(ord(letter).to_bytes(4)).digest(256), np.uint8)
    ).astype(int)


def compute_reference_profile(*texts):
    trigram_counts = Counter()
    profile = np.zeros(2048)
    for text in texts:
        normalised = " "
        for character in (
            normalize("NFC", "".join(character.lower()[0] for character in text)) + " "
        ):
            is_letter = character.isalpha() or (
                category(character)[0] == "M" and normalised[-1] != " "
            )
            normalised += character if is_letter else " " * (normalised[-1] != " ")
        trigram_counts.update(zip(normalised, normalised[1:], normalised[2:]))
    for (a, b, c), n in trigram_counts.items():
        profile += (
            round(2 * n**0.5)
            * np.roll(letter_vector(a), 16)
            * np.roll(letter_vector(b), 8)
            * letter_vector(c)
        )
    return profile / (np.linalg.norm(profile) or 1)


@pytest.mark.parametrize("window_bytes", [1, 9, 10**6])
def test_scores_match_reference_cosine_similarity_for_any_window_size(
    profiles, window_bytes
):
    training_texts = {
        language: [generate_text(n + k, 300, language) for k in (0, 4, 8)]
        for n, language in enumerate(SYLLABLES)
    }
    prototypes = {
        language: compute_reference_profile(*texts)
        for language, texts in training_texts.items()
    }
    combining_char_texts = [
        "किताबें  हैं",
        "1\u0301 \u0301a\u0323\u0308\u0308\u0308b",
        normalize("NFD", "한글 déjà"),
    ]
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *combining_char_texts,
        *(generate_text(99, 30, language) for language in SYLLABLES),
    ]:
        profile, (prediction,) = (
            compute_reference_profile(text),
            profiles.classify(pa.array([text]), window_bytes).to_pylist(),
        )
        score, language = max(
            (profile @ prototype, language)
            for language, prototype in prototypes.items()
        )
        assert prediction == {
            "lang_pred": language if profile.any() else "und",
            "score": pytest.approx(max(score, 0)),
        }


def test_distinguishes_languages_that_differ_only_in_vowel_signs(spark):
    docs_df = create_documents_df(
        spark,
        [make_document(1, "किताब मिलाप", "ia"), make_document(2, "कुतुब मुलुप", "uu")],
    )
    assert collect_multiset(
        identify_languages(docs_df, fit_language_profiles(docs_df))
    ) == {(1, "ia", 1.0): 1, (2, "uu", 1.0): 1}
