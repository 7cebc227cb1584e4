"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product of its letter vectors,
each rotated by its position, and a text's profile is the weighted sum of its trigram vectors. A language's prototype is
the profile of all its training text. Each text is assigned the language whose prototype has the highest cosine
similarity to its profile.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import shake_128
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from stakeline.llm.rows import doc_id
from stakeline.llm.texts import (
    split_character_windows,
    map_texts,
    dictionary_encode,
    lengths_to_parent_indices,
    make_struct_array,
    iter_slices,
)

UNDETERMINED_LANGUAGE = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1024
MIN_SCORE = 0.07

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_FIRST_COMBINING_MARK = ord("\N{COMBINING GRAVE ACCENT}")
# A slice's profiles come from a dense text-by-trigram matrix product, which is only efficient for small slices.
_PROFILE_SLICE_BYTES = 128 << 10
_WINDOW_BYTES = 1 << 20
_TRIGRAM_BATCH_SIZE = 256
_BINDING_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels and their prototypes, with one L2-normalized row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array, window_bytes: int = _WINDOW_BYTES) -> pa.Array:
        trigrams, counts = _build_trigram_count_matrix(texts, window_bytes)
        profiles = np.zeros((len(texts), self.prototypes.shape[1]))
        for chunk in (
            slice(start, start + _BINDING_BATCH_SIZE)
            for start in range(0, len(trigrams), _BINDING_BATCH_SIZE)
        ):
            profiles += bundle_trigram_vectors(
                trigrams[chunk],
                _dampen_counts(counts[:, chunk].astype(np.float32)),
                profiles.shape[1],
            )
        norms = np.linalg.norm(profiles, axis=1)
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            cosines = profiles[norms > 0] @ self.prototypes.T / norms[norms > 0, None]
            best_indices[norms > 0], scores[norms > 0] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1).round(9)
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                best_indices
            ),
            score=scores,
        )


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from all of its text, ignoring rows with no language or no letters.

    The prototypes are sent to every task, so more than ``max_languages`` languages raises ``ValueError``.
    """
    if dimensions % 8:
        raise ValueError("the number of dimensions must be a multiple of 8")
    labelled = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram long, n long"
    )
    trigram_counts = partial_counts.groupBy("lang", "trigram").agg(
        F.sum("n").alias("n")
    )
    partial_profiles = trigram_counts.mapInArrow(
        partial(_build_partial_profiles, dimensions=dimensions),
        "lang string, profile array<long>",
    )
    profile_rows = (
        partial_profiles.select("lang", posexplode("profile").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value AS profile"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"the column lang holds more than {max_languages} languages")
    prototypes = np.array([row.profile for row in profile_rows], float).reshape(
        len(profile_rows), dimensions
    )
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(tuple(row.lang for row in profile_rows), prototypes / norms)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, based only on its full text. Requires no shuffle.

    The score is the cosine similarity to the nearest prototype, clipped at 0. Ties go to the first language in code
    point order. Null texts and texts with no letters get ``und`` with score 0, as do all texts if no language was
    fitted. Duplicate rows get the same prediction, and empty input returns an empty result. Long texts are processed
    in 1 MB windows and need additional memory only for their distinct trigrams.
    """
    return docs.select(doc_id(), _predict_language(profiles).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter to rows in a ``wanted`` language (by default, any fitted one) that score at least ``min_score``.

    The default threshold is three standard deviations above the cosine similarity of unrelated profiles; texts of two
    or three words still pass. Texts with no letters are always dropped. If no language was fitted and ``wanted`` is
    None, all other texts are kept.
    """
    if wanted is None and not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(profiles)
    languages = [
        name
        for name in (profiles.languages if wanted is None else wanted)
        if name != UNDETERMINED_LANGUAGE
    ]
    return docs.filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    return map_texts(
        profiles.classify, "lang_pred string, score double", _PROFILE_SLICE_BYTES
    )


def _build_trigram_count_matrix(
    texts: pa.Array, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in a slice and a count matrix with one row per text."""
    seen_trigrams = np.zeros(0, np.int64)
    counts = np.zeros((len(texts), 0), np.int64)
    for trigrams, text_indices in _extract_trigrams(texts, window_bytes):
        distinct, codes = dictionary_encode(trigrams)
        shape = (len(texts), len(distinct))
        window_counts = np.bincount(
            text_indices * shape[1] + codes, minlength=shape[0] * shape[1]
        ).reshape(shape)
        seen_trigrams, counts = (
            _merged(seen_trigrams, counts, distinct.to_numpy(), window_counts)
            if len(seen_trigrams)
            else (distinct.to_numpy(), window_counts)
        )
    return seen_trigrams, counts


def _merged(
    trigrams: np.ndarray,
    counts: np.ndarray,
    new_trigrams: np.ndarray,
    new_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    combined = np.concatenate([trigrams, new_trigrams])
    order = np.argsort(combined, kind="stable")
    starts = np.flatnonzero(np.diff(combined[order], prepend=-1))
    return combined[order[starts]], np.add.reduceat(
        np.hstack([counts, new_counts])[:, order], starts, axis=1
    )


def _extract_trigrams(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's trigrams (three code points packed into one integer) and their text indices.

    Texts are lowercased and NFC-normalized. A combining mark after a letter counts as a letter, and each run of
    non-letters collapses to one space.
    """
    windows, overlap = split_character_windows(texts, window_bytes), " "
    for window in windows:
        suffix = " " if window is windows[-1] else ""
        padded = [
            f"{overlap}{normalize('NFC', text)}{suffix}"
            for text in pc.utf8_lower(window).to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        text_indices = lengths_to_parent_indices(
            np.array([len(text) for text in padded], np.int64)
        )
        is_letter = _letter_mask(code_points)
        keep_mask = np.concatenate(
            [
                [True],
                is_letter[1:]
                | is_letter[:-1]
                | (text_indices[1:] != text_indices[:-1]),
            ]
        )
        letters = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.int64)
        text_indices = text_indices[keep_mask]
        trigrams = (
            letters[:-2] << 2 * _CODE_POINT_BITS
            | letters[1:-1] << _CODE_POINT_BITS
            | letters[2:]
        )
        in_same_text, overlap = text_indices[:-2] == text_indices[2:], "".join(
            map(chr, letters[-2:])
        )
        yield trigrams[in_same_text], text_indices[2:][in_same_text]


def _letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of letters, including the combining marks that follow them.

    Assumes the first code point is either a space or a letter carried over from the previous window.
    """
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    is_letter[0] = code_points[0] != _SPACE
    candidates = np.unique(
        code_points[(code_points >= _FIRST_COMBINING_MARK) & ~is_letter]
    )
    if marks := [
        code_point
        for code_point in candidates.tolist()
        if category(chr(code_point)).startswith("M")
    ]:
        return is_letter[
            np.maximum.accumulate(
                np.where(np.isin(code_points, marks), 0, np.arange(len(code_points)))
            )
        ]
    return is_letter


def _dampen_counts(counts: np.ndarray) -> np.ndarray:
    """Apply square-root scaling so that one repeated word cannot dominate a profile.

    Rounding to integers makes later sums independent of summation order.
    """
    return np.rint(2 * np.sqrt(counts))


def bundle_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``.

    Vectors are bit-packed, with a set bit representing -1. Multiplication is XOR, and each rotation is by one byte.
    """
    packed_vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        letters, codes = dictionary_encode(
            (trigrams >> position * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS)
        )
        letter_vectors = b"".join(
            shake_128(letter.to_bytes(4)).digest(dimensions // 8)
            for letter in letters.to_pylist()
        )
        packed_vectors ^= np.roll(
            np.frombuffer(letter_vectors, np.uint8).reshape(-1, dimensions // 8),
            position,
            axis=1,
        )[codes]
    negative_sums = np.zeros((len(weights), dimensions), weights.dtype)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        chunk = slice(start, start + _TRIGRAM_BATCH_SIZE)
        negative_sums += weights[:, chunk] @ np.unpackbits(
            packed_vectors[chunk], axis=1
        ).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, docs in _group_by_language(batches):
        for rows in iter_slices(docs["text"], 4 * _PROFILE_SLICE_BYTES):
            for window_trigrams, _ in _extract_trigrams(
                docs["text"][rows], _WINDOW_BYTES
            ):
                trigrams, counts = pc.value_counts(window_trigrams).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": trigrams,
                        "n": counts,
                    }
                )


def _build_partial_profiles(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for language, counts in _group_by_language(batches):
        (profile,) = bundle_trigram_vectors(
            counts["trigram"].to_numpy(),
            _dampen_counts(counts["n"].to_numpy()[None]),
            dimensions,
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, 1),
                "profile": pa.array([profile.astype(np.int64)]),
            }
        )
