"""Assign each fixed-length text window a content-defined key that adjacent windows usually share.

A window's anchor is the leftmost of its first ``reach`` positions with the minimum byte n-gram hash (winnowing;
Schleimer, Wilkerson and Aiken, 2003). The key hashes the ``window - reach + 1`` bytes starting at the anchor, all within
the window. Identical windows therefore have equal keys, and a smaller reach gives shorter runs and more selective keys.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakeline.llm.texts import flatten_bytes

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows sharing a ``key``, with their ``text`` index, byte range and ``anchors`` count."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchors: np.ndarray


def split_anchored_runs(texts: pa.Array, window: int, reach: int) -> AnchoredRuns:
    """Split texts into runs of fewer than ``2 * reach`` windows. Each text must be at least one window long."""
    data, offsets = flatten_bytes(texts)
    key_bytes = window - reach + 1
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1) << np.uint64(
        8 * max(_WORD_BYTES - key_bytes, 0)
    )

    indexed_hashes = (words * _HASH_MULTIPLIER) & ~_LOW_32_BITS_MASK | np.arange(
        len(data), dtype=np.uint64
    )
    minimizers = _sliding_minimum(indexed_hashes, reach)[: len(data) - window + 1]
    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    keys = _hash_substrings(
        words, (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64), key_bytes
    )

    # In periodic text the anchor moves with every period while the key stays the same, so merge those runs.
    group_keys = np.stack(
        [keys, text_indices, (starts - offsets[text_indices]) // reach]
    )
    group_starts = np.flatnonzero(
        np.append(True, (group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0))
    )
    anchor_counts = np.diff(group_starts, append=len(keys))
    keys = keys[group_starts]
    starts = starts[group_starts]
    text_indices = text_indices[group_starts]
    stops = np.minimum(
        np.append(starts[1:], len(data)) + window - 1, offsets[text_indices + 1]
    )
    return AnchoredRuns(
        keys,
        text_indices,
        starts - offsets[text_indices],
        stops - offsets[text_indices],
        anchor_counts,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    last_offset = max(length - _WORD_BYTES, 0)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, last_offset, _WORD_BYTES), last_offset]:
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
