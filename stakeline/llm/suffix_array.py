"""Suffix array (two-stage sort; Itoh and Tanaka, 1999) and LCP array construction for a single block of symbols."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stakeline.llm.texts import lengths_to_offsets

# Symbols range from 1 to 511, and 0 is the end sentinel. Including the S-type flag bit, six fit in a 64-bit word.
_SYMBOL_BITS = 10
_WORD_SYMBOLS = 6
_COMPARISON_BATCH_SIZE = 1 << 22


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Only S-type suffixes (those smaller than the next suffix) are sorted directly. The order of the remaining, L-type
    suffixes is induced from them.
    """
    padded = np.concatenate([symbols, np.zeros(1, np.uint16)], dtype=np.uint16)
    is_s_type = s_type_mask(padded)
    return _induced_sort(padded, is_s_type, _sort_s_type_suffixes(padded, is_s_type))[
        1:
    ]


def s_type_mask(padded: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The next differing symbol determines the type; the sentinel is S-type."""
    run_ends = np.flatnonzero(np.append(padded[:-1] != padded[1:], True))
    is_s_type_run = np.append(padded[run_ends[:-1]] < padded[run_ends[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1))


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    If two adjacent suffixes are preceded by the same symbol, the suffixes starting one position earlier are also
    adjacent and their LCP is one longer. Only the remaining, irreducible pairs are compared directly
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(size + 1, np.uint16)], dtype=np.uint16)
    predecessors = np.append(size, suffix_array[:-1])
    irreducible = np.flatnonzero(
        (padded[suffix_array - 1] != padded[predecessors - 1]) | (predecessors == size)
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[suffix_array[irreducible]] = _find_first_mismatches(
        padded, suffix_array[irreducible], predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


class _Ranking:
    """Ranks items by successive sort keys. ``tied`` holds the items that still share a rank, in their current order."""

    def __init__(self, keys: np.ndarray):
        self.rank = np.empty(len(keys), np.int64)
        order = np.argsort(keys)
        self._settle(order, np.arange(len(keys)), keys[order])

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using one additional key per tied item. Keys must be between 0 and the total number of items."""
        composite_keys = self.rank[self.tied] * (len(self.rank) + 1) + keys
        order = np.argsort(composite_keys, kind="stable")
        self._settle(self.tied[order], self._places, composite_keys[order])

    def _settle(
        self, items: np.ndarray, positions: np.ndarray, keys: np.ndarray
    ) -> None:
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self.rank[items] = np.maximum.accumulate(positions * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        self.tied, self._places = items[is_tied], positions[is_tied]


def _sort_s_type_suffixes(padded: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes by their substrings up to the next S-type position, then break ties by prefix doubling."""
    tagged_symbols = np.concatenate(
        [padded * 2 + is_s_type, np.zeros(_WORD_SYMBOLS, np.uint16)]
    )
    packed_words = np.zeros(len(padded), np.int64)
    for offset in range(_WORD_SYMBOLS):
        packed_words <<= _SYMBOL_BITS
        packed_words |= tagged_symbols[offset : offset + len(padded)]

    starts = np.flatnonzero(is_s_type)
    gaps = np.diff(starts, append=starts[-1])
    keys = packed_words[starts]
    ranking = _Ranking(keys)
    ranking.refine(_rank_long_gaps(tagged_symbols, starts, gaps)[ranking.tied])
    successors = np.minimum(np.arange(1, len(starts) + 1), len(starts) - 1)
    while len(ranking.tied):
        ranking.refine(ranking.rank[successors[ranking.tied]])
        successors = successors[successors]
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranking.rank] = starts
    return sorted_starts


def _rank_long_gaps(
    tagged_symbols: np.ndarray, starts: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Rank the few substrings between S-type positions that do not fit in one packed word. All others get rank 0."""
    long_indices = np.flatnonzero(gaps >= _WORD_SYMBOLS)
    symbol_bytes = tagged_symbols.astype(">u2").tobytes()
    bounds = zip(
        (2 * starts[long_indices]).tolist(),
        (2 * (starts + gaps + 1)[long_indices]).tolist(),
        strict=True,
    )
    substrings = [symbol_bytes[start:stop] for start, stop in bounds]
    rank_by_substring = {
        substring: rank for rank, substring in enumerate(sorted(set(substrings)))
    }
    ranks = np.zeros(len(starts), np.int64)
    ranks[long_indices] = [rank_by_substring[substring] for substring in substrings]
    return ranks


def _induced_sort(
    padded: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    First-symbol buckets are scanned in ascending order. When the suffix starting one position before a scanned suffix
    is L-type, it is inserted at the head of its own bucket.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(padded))
    bucket_heads = bucket_offsets[:-1].copy()
    suffix_array = np.empty(len(padded), np.int64)
    cumulative_l_counts = np.cumsum(
        np.bincount(padded[~is_s_type], minlength=len(bucket_heads))
    )
    suffix_array[
        np.arange(len(s_suffixes)) + cumulative_l_counts[padded[s_suffixes]]
    ] = s_suffixes
    for symbol in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        cursor = bucket_offsets[symbol]
        while cursor < bucket_heads[symbol]:
            preceding = suffix_array[cursor : bucket_heads[symbol]] - 1
            same_bucket = preceding[padded[preceding] == symbol]
            cursor = bucket_heads[symbol]
            bucket_heads[symbol] += len(same_bucket)
            suffix_array[cursor : bucket_heads[symbol]] = same_bucket
        preceding = (
            suffix_array[bucket_offsets[symbol] : bucket_offsets[symbol + 1]] - 1
        )
        l_suffixes = preceding[padded[preceding] > symbol]
        l_suffixes = l_suffixes[np.argsort(padded[l_suffixes], kind="stable")]
        counts = np.bincount(padded[l_suffixes], minlength=len(bucket_heads))
        suffix_array[
            np.arange(len(l_suffixes))
            + np.repeat(bucket_heads - lengths_to_offsets(counts)[:-1], counts)
        ] = l_suffixes
        bucket_heads += counts
    return suffix_array


def _find_first_mismatches(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the offset in ``padded`` at which each ``left`` suffix first differs from its ``right`` suffix."""
    mismatches = np.empty(len(left), np.int64)
    pending_pairs = np.arange(len(left))
    width = 4
    while len(pending_pairs):
        width = min(
            2 * width,
            max(_COMPARISON_BATCH_SIZE // len(pending_pairs), 1),
            len(padded) // 2 + 1,
        )
        windows = sliding_window_view(padded, width)
        differs = windows[left] != windows[right]
        first_mismatch = differs.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~differs[:, 0]
        mismatches[pending_pairs] = left + first_mismatch
        pending_pairs = pending_pairs[all_equal]
        left = left[all_equal] + width
        right = right[all_equal] + width
    return mismatches
