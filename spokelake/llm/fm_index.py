"""FM-index over one shard, with backward search vectorized across many sequences.

The index stores neither the text nor its suffix array: only the bit-packed Burrows-Wheeler
transform, plus about three bytes per symbol of LCP (longest common prefix) data for shortening
matches. Matching statistics follow Ohlebusch, Gog and Kügel, "Computing matching statistics and
maximal exact matches on compressed full-text indexes" (2010).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokelake.llm.arrays import lengths_to_offsets
from spokelake.llm.suffix_array import build_permuted_lcp, build_suffix_array

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - 1
_SEPARATOR = 0


class BitVector:
    """Packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self.ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        lower_bits = self.words.take(word_index) & _LOW_BIT_MASKS.take(positions & 63)
        return self.ones_before.take(word_index) + np.bitwise_count(lower_bits)


class WaveletTree:
    """Pointerless wavelet tree in which the nodes of each level share one bit vector."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_bit_set = symbols & (1 << level) != 0
            self.levels.append(BitVector(is_bit_set))
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: each symbol's rank at its position plus the count of smaller ones.

        Branching starts at the least significant bit, so the leaves are sorted and no cumulative
        count table is needed.
        """
        for level, bits in enumerate(self.levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.zeros + ones - zeros)
        return positions


class FmIndex:
    """FM-index over concatenated sequences. Sequences flagged in `doubled` count as two copies."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doubled: np.ndarray):
        encoded = pa.array(symbols).dictionary_encode()
        text = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], _SEPARATOR)
        suffix_array = build_suffix_array(text)
        self.alphabet = encoded.dictionary
        self.rows = len(suffix_array)
        self.preceding = WaveletTree(
            np.append(text, np.int32(_SEPARATOR))[suffix_array - 1]
        )
        self.doubled = BitVector(
            np.append(np.repeat(doubled, np.diff(offsets) + 1), False)[suffix_array]
        )

        max_length = np.diff(offsets).max(initial=0)
        permuted_lcp = np.minimum(build_permuted_lcp(text, suffix_array), max_length)
        self.shared = np.append(permuted_lcp[suffix_array], 0).astype(
            np.min_scalar_type(max_length)
        )
        self.upwards, self.downwards = _NearestSmallerIndex(
            self.shared, -1
        ), _NearestSmallerIndex(self.shared, 1)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        A match must appear in the index at least `occurrences` times (1 or 2). All sequences are
        searched backward in lockstep. A match that cannot be extended to the left is shortened
        on the right until it can.
        """
        codes = (
            pc.index_in(pa.array(symbols), self.alphabet).fill_null(-1).to_numpy() + 1
        )
        statistics = np.zeros(len(symbols), np.int32)
        non_empty = offsets[1:] > offsets[:-1]
        pos = offsets[1:][non_empty] - 1
        starts = offsets[:-1][non_empty]
        intervals = np.repeat([[0], [self.rows]], len(pos), axis=1)
        length = np.zeros(len(pos), np.int32)
        while len(pos):
            code = codes[pos]
            extended = self.preceding.descend(code, intervals)
            low, high = extended + self.doubled.rank(extended)
            can_extend = (high - low >= occurrences) & (code != _SEPARATOR)
            must_shorten = ~can_extend & (length > 0)
            intervals = np.where(can_extend, extended, intervals)
            length = length + can_extend
            statistics[pos] = length
            intervals[:, must_shorten], length[must_shorten] = self._shorten(
                intervals[:, must_shorten]
            )
            pos = pos - ~must_shorten
            active = np.flatnonzero(pos >= starts)
            pos = pos[active]
            starts = starts[active]
            intervals = intervals.take(active, 1)
            length = length[active]
        return statistics

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and its prefix length for each match.

        This corresponds to the longest prefix that occurs more often than the match itself.
        """
        low, high = intervals
        boundary = np.where(self.shared[low] >= self.shared[high], low, high)
        length = self.shared[boundary]
        parents = np.stack(
            [
                boundary - self.upwards.of(boundary),
                boundary + self.downwards.of(boundary),
            ]
        )
        return np.where(length > 0, parents, [[0], [self.rows]]), length


class _NearestSmallerIndex:
    """Distance from each positive value to the nearest smaller value in one direction.

    Most distances fit in one byte; larger ones are stored in an overflow table.
    """

    _FAR = 255

    def __init__(self, values: np.ndarray, direction: int):
        positions = np.arange(len(values))
        nearest = positions + direction
        pending = np.flatnonzero(values)
        while len(pending := pending[values[nearest[pending]] >= values[pending]]):
            nearest[pending] = nearest[nearest[pending]]
        distances = np.abs(nearest - positions)
        self.near = np.minimum(distances, self._FAR).astype(np.uint8)
        self.far_places = np.flatnonzero(distances >= self._FAR)
        self.far = distances[self.far_places]

    def of(self, positions: np.ndarray) -> np.ndarray:
        distances = self.near[positions].astype(np.int64)
        is_overflow = distances == self._FAR
        distances[is_overflow] = self.far[
            np.searchsorted(self.far_places, positions[is_overflow])
        ]
        return distances
