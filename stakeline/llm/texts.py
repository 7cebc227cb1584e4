"""Working through a column of texts inside a task, a bounded number of bytes at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
# What a row counts for at least, so that slices of very short texts stay small too.
ROW_BYTES = 1024

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")
_UTF8_CHARACTER_PATTERN = re.compile(rb"[^\x80-\xBF][\x80-\xBF]*")
# The Korean vowels and final consonants, which form a syllable with what comes before them.
_COMBINING_JAMO = range(0x1160, 0x1200)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts with at most ``max_bytes``; a longer text is a run of its own."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), ROW_BYTES)
    before = lengths_to_offsets(sizes)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(before, before[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    work: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """The column that ``work`` computes from slices of the column ``text``, in which nulls are empty strings."""

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts, max_bytes):
                yield work(texts[rows].fill_null(""))

    return arrow_udf(over_batches, result_type)("text")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes, whose ``split`` and ``lower`` know ASCII white space and A-Z only."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls laid end to end, not copied, and the :func:`offsets_of` the texts in them."""
    _, offsets, data = texts.buffers()
    width = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_word_windows(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """A slice as it is, or a lone text in parts, not copied, that end at the first white space after ``max_bytes``."""
    return _split_windows(
        texts,
        max_bytes,
        lambda data, start: (
            space.end() for space in _WHITESPACE_PATTERN.finditer(data, start)
        ),
    )


def split_character_windows(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> list[pa.Array]:
    """Like :func:`word_windows`, but a part ends before the first character that cannot combine with its last."""

    def boundaries(data: np.ndarray, start: int) -> Iterator[int]:
        for found in _UTF8_CHARACTER_PATTERN.finditer(data, start):
            character = bytes(found[0]).decode(errors="replace")[0]
            if not (
                category(character).startswith("M") or ord(character) in _COMBINING_JAMO
            ):
                yield found.start()

    return _split_windows(texts, max_bytes, boundaries)


def _split_windows(
    texts: pa.Array,
    max_bytes: int,
    boundaries: Callable[[np.ndarray, int], Iterator[int]],
) -> list[pa.Array]:
    if len(texts) != 1:
        return [texts]
    data, cuts = flatten_bytes(texts)[0], [0]
    while (cut := next(boundaries(data, cuts[-1] + max_bytes), len(data))) < len(data):
        cuts.append(cut)
    return [_to_string_array(part) for part in np.split(data, cuts[1:])]


def _to_string_array(data: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([0, len(data)], np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of characters other than ASCII white space, in order, and the number of the text that each is from."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    owners = lengths_to_parent_indices(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), owners[is_word]


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and the position of each value among them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of the given lengths laid end to end, the number of the list that each item is from."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """For lists of the given lengths laid end to end, where each starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
