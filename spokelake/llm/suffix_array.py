"""Build the suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array of one shard.

The algorithms follow Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting" (2009), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix
array" (2009).
"""

from __future__ import annotations

import numpy as np

from spokelake.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    segment_sums,
    stable_argsort,
)

_UNFILLED = -1
# Runs of filled slots shorter than this are faster to scan in pure Python than with NumPy.
_SHORT_RUN_LENGTH = 48


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, with the empty suffix first.

    Symbols must be small non-negative integers, such as bytes or dictionary ids.
    """
    text = np.zeros(len(symbols) + 1, np.int32)
    np.add(symbols, 1, out=text[:-1], dtype=np.int32, casting="unsafe")
    return _sort_suffixes(text)


def build_permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, in text order."""
    size, itemsize = len(symbols), symbols.itemsize
    phi = np.full(size + 1, size, np.int32)
    phi[suffix_array[1:]] = suffix_array[:-1]

    # If both suffixes are preceded by the same symbol, the value is reducible: PLCP[i - 1] - 1.
    prev_symbols = np.append(-1, symbols.astype(np.int32))
    positions = np.flatnonzero((prev_symbols != prev_symbols[phi])[:-1])
    match_ends = np.arange(size + 1)
    words = sliding_uint64(symbols.tobytes())
    left = positions
    right = phi[positions].astype(np.int64)
    while len(positions):
        diff_bits = words[left * itemsize] ^ words[right * itemsize]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        match_lengths = np.minimum(
            equal_bits // (8 * itemsize), size - np.maximum(left, right)
        )
        left = left + match_lengths
        right = right + match_lengths
        match_ends[positions] = left
        active = np.flatnonzero(match_lengths == 8 // itemsize)
        positions = positions[active]
        left = left[active]
        right = right[active]
    return np.maximum.accumulate(match_ends) - np.arange(size + 1)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. `text` must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[
        buckets.induce(lms_positions[stable_argsort(text[lms_positions])])
    ]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (from one LMS position to the next, inclusive)."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    symbols = text[concat_ranges(starts, lengths)]
    prev_indices = np.arange(len(symbols)) - np.repeat(lengths, lengths)
    mismatches = segment_sums(
        symbols != symbols[prev_indices], lengths_to_offsets(lengths)
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(run_start_mask(lengths) | (mismatches > 0)) - 1
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
        self.text = text
        self.bounds = lengths_to_offsets(sizes)[::2]
        self.holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The bucket of suffix i - 1 if it has the type being induced (L or S), otherwise -1.
        self.larger_before = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self.smaller_before = np.insert(np.where(is_s_type, text, -1)[:-1], 0, -1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the LMS suffixes, grouped by first symbol."""
        # Suffix 0 induces nothing, so it is the placeholder for slots that the first scan skips.
        slots = np.where(self.holds_smaller, np.int32(0), np.int32(_UNFILLED))
        counts = np.bincount(self.text[lms_suffixes], minlength=len(self.bounds) - 1)
        slots[concat_ranges(self.bounds[1:] - counts, counts)] = lms_suffixes
        _scan(slots, self.bounds[:-1].copy(), self.larger_before)

        reversed_slots = np.where(self.holds_smaller, np.int32(_UNFILLED), slots)[
            ::-1
        ].copy()
        reversed_slots[-1] = len(slots) - 1
        _scan(reversed_slots, len(slots) - self.bounds[1:], self.smaller_before)
        return reversed_slots[::-1]


def _scan(
    slots: np.ndarray, bucket_heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Run one induction pass: for each suffix i, put i - 1 in its bucket's next free slot.

    A suffix only fills later slots, so all slots up to the first unfilled one can be
    processed as one batch.
    """
    slots_view = slots.data
    heads_view = bucket_heads.data
    buckets_view = prev_buckets.data
    position, batch_size = 0, _SHORT_RUN_LENGTH
    while position < len(slots):
        lookahead = slots[position : position + 4 * batch_size + 1024]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _UNFILLED else len(lookahead)
        if batch_size < _SHORT_RUN_LENGTH:
            batch_size = 2 * _SHORT_RUN_LENGTH
            for suffix in slots_view[position : position + batch_size]:
                if (bucket := buckets_view[suffix]) >= 0:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        else:
            _place_in_buckets(
                slots,
                bucket_heads,
                lookahead[:batch_size],
                prev_buckets.take(lookahead[:batch_size]),
            )
        position += batch_size


def _place_in_buckets(
    slots: np.ndarray,
    bucket_heads: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
) -> None:
    (inducing_indices,) = (buckets >= 0).nonzero()
    sort_keys = buckets.take(inducing_indices).astype(np.int64) << 32 | inducing_indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    rank_in_bucket = np.arange(len(sort_keys))
    rank_in_bucket -= np.maximum.accumulate(rank_in_bucket * run_start_mask(buckets))
    slots[bucket_heads.take(buckets) + rank_in_bucket] = (
        suffixes.take(sort_keys & 0xFFFFFFFF) - 1
    )
    np.add.at(bucket_heads, buckets, 1)
