"""Set similarity self-join within one tile, using a signature tree.

Each leaf is the token bitmap of one set. Each internal node holds the OR of its children's bitmaps
and the range of their sizes, which give an upper bound on the overlap of any two sets under a pair
of nodes. The tree is joined with itself, and a node pair is pruned as soon as that bound is too
low to meet the Jaccard similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa

from spokelake.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
    concat_ranges,
    segment_sums,
)

_BRANCHING_FACTOR = 4
_TOP_NODES = 16
_MIXED_LABEL = -1
# Number of bitmap words and number of tokens compared per batch.
_STEP_WORDS, _STEP_TOKENS = 1 << 16, 1 << 19


class IntegerSets:
    """Sets of integers below 2^31, built from the set id and value of each element."""

    def __init__(self, set_ids: np.ndarray, values: np.ndarray, count: int):
        self.elements = np.sort(set_ids.astype(np.int64) << 32 | values)
        self.sizes = np.bincount(set_ids, minlength=count)
        self.starts = lengths_to_offsets(self.sizes)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        overlaps = np.zeros(len(left), np.int64)
        if not len(self.elements):
            return overlaps
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(self.sizes[left])[:-1] // _STEP_TOKENS)
        )
        for start, end in pairwise([*batch_starts, len(left)]):
            sizes = self.sizes[left[start:end]]
            values = (
                self.elements[concat_ranges(self.starts[left[start:end]], sizes)]
                & 0xFFFFFFFF
            )
            positions = find_sorted(
                self.elements, np.repeat(right[start:end], sizes) << 32 | values
            )
            overlaps[start:end] = segment_sums(
                positions >= 0, lengths_to_offsets(sizes)
            )
        return overlaps


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one level of the tree.

    `largest` counts only tokens that also occur in another set. `hidden` is the maximum number of
    tokens that any set under the node loses to bit collisions in its bitmap.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _TreeLevel:
        return _TreeLevel(
            _reduce_by_parent(np.bitwise_or, self.bitmaps),
            _reduce_by_parent(np.minimum, self.smallest),
            _reduce_by_parent(np.maximum, self.largest),
            _reduce_by_parent(np.maximum, self.hidden),
        )

    def common_bits(
        self, left: np.ndarray, right: np.ndarray, num_words: int | None = None
    ) -> np.ndarray:
        intersection = self.bitmaps[left, :num_words] & self.bitmaps[right, :num_words]
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)


class SignatureTree:
    """A signature tree over non-empty sorted sets, given as concatenated `tokens` and `sizes`.

    The most frequent tokens each get a dedicated bit. The rest share an equal number of extra bits.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self.threshold = threshold
        codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
        frequencies = np.bincount(codes)
        rank_by_code = np.empty_like(frequencies)
        rank_by_code[np.argsort(-frequencies)] = np.arange(len(frequencies))
        is_shared = (frequencies > 1)[codes]
        set_ids = segment_ids(sizes)[is_shared]
        ranks = rank_by_code[codes[is_shared]]
        shared_counts = np.bincount(set_ids, minlength=len(sizes))

        # Similar sets usually share their minimum token, so sorting by it keeps node bitmaps sparse.
        self.sets = np.lexsort(
            (sizes - shared_counts, tokens[lengths_to_offsets(sizes)[:-1]])
        )
        leaf_ids = np.argsort(self.sets)[set_ids]

        self.own_words = ceil(2 * sizes.mean() / 64)
        dedicated_bits = 64 * self.own_words
        is_rare = ranks >= dedicated_bits
        self.rare = IntegerSets(leaf_ids[is_rare], ranks[is_rare], len(sizes))
        bits = np.zeros((len(sizes), dedicated_bits * (1 + is_rare.any())), bool)
        bits[
            leaf_ids, np.where(is_rare, dedicated_bits + ranks % dedicated_bits, ranks)
        ] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        shared_counts = shared_counts[self.sets]
        collisions = shared_counts - np.bitwise_count(bitmaps).sum(
            axis=1, dtype=np.int64
        )
        self.levels = [_TreeLevel(bitmaps, sizes[self.sets], shared_counts, collisions)]
        while len(self.levels[-1].bitmaps) > _TOP_NODES:
            self.levels.append(self.levels[-1].parents())

    def similar_pairs(
        self, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all pairs of sets that have different `labels` and meet the threshold.

        The caller may merge labels between batches. Subtrees with a single label are then pruned,
        so connecting a large cluster of near-duplicates takes about one comparison per set.
        """
        labels_by_level = self._node_labels(labels)
        batch_size = max(_STEP_WORDS // (16 + self.levels[0].bitmaps.shape[1]), 1)
        stack = [(len(self.levels) - 1, *np.triu_indices(len(self.levels[-1].bitmaps)))]
        while stack:
            height, left, right = stack.pop()
            level = self.levels[height]
            node_labels = labels_by_level[height]
            max_overlap = np.minimum(level.largest[left], level.largest[right])
            labels_differ = (node_labels[left] != node_labels[right]) | (
                node_labels[left] == _MIXED_LABEL
            )
            left, right = self._reaching(
                level, left, right, max_overlap * labels_differ
            )
            collisions = np.minimum(level.hidden[left], level.hidden[right])
            left, right = self._reaching(
                level, left, right, level.common_bits(left, right) + collisions
            )
            if height:
                left, right = _expand_child_pairs(
                    left, right, len(self.levels[height - 1].bitmaps)
                )
                for i in reversed(range(0, len(left), batch_size)):
                    stack.append(
                        (
                            height - 1,
                            left[i : i + batch_size],
                            right[i : i + batch_size],
                        )
                    )
                continue
            exact_overlap = level.common_bits(
                left, right, self.own_words
            ) + self.rare.overlaps(left, right)
            left, right = self._reaching(level, left, right, exact_overlap)
            if len(left):
                yield self.sets[left], self.sets[right]
                labels_by_level = self._node_labels(labels)

    def _reaching(
        self,
        level: _TreeLevel,
        left: np.ndarray,
        right: np.ndarray,
        overlap: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        min_union = level.smallest[left] + level.smallest[right] - overlap
        meets_threshold = (
            overlap * self.threshold.denominator >= min_union * self.threshold.numerator
        )
        return left[meets_threshold], right[meets_threshold]

    def _node_labels(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return, per level, the label shared by all sets under each node, or `_MIXED_LABEL`."""
        levels = [labels[self.sets]]
        for _ in self.levels[1:]:
            min_label = _reduce_by_parent(np.minimum, levels[-1])
            max_label = _reduce_by_parent(np.maximum, levels[-1])
            levels.append(np.where(min_label == max_label, min_label, _MIXED_LABEL))
        return levels


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place under the lowest label. Labels are < `len(labels)`."""
    while (labels[left] != labels[right]).any():
        lower, higher = np.sort([labels[left], labels[right]], axis=0)
        parent = np.arange(len(labels))
        np.minimum.at(parent, higher, lower)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels[:] = parent[labels]


def _reduce_by_parent(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    return ufunc.reduceat(values, np.arange(0, len(values), _BRANCHING_FACTOR))


def _expand_child_pairs(
    left: np.ndarray, right: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(
        np.arange(_BRANCHING_FACTOR**2), _BRANCHING_FACTOR
    )
    left = left[:, None] * _BRANCHING_FACTOR + left_offsets
    right = right[:, None] * _BRANCHING_FACTOR + right_offsets
    is_valid = (left <= right) & (right < count)
    return left[is_valid], right[is_valid]
