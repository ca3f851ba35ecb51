"""Apply byte-pair encoding (BPE) merges to a batch of words in vectorized rounds."""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np

from spokelake.llm.arrays import lengths_to_offsets
from spokelake.llm.piece_model import NO_MERGE, PieceModel

# Each round merges one pair per word, so without a cap a million-character word could take a
# million rounds.
_MAX_ROUNDS = 96


def merge_words(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply BPE merges to words, given as concatenated `symbols` and positive word `lengths`.

    Returns, for each input symbol, the id of the piece that starts there, or -1. Each round merges
    the lowest-ranked pair in every word, taking the leftmost on ties. Words with no mergeable pair
    are removed, and the arrays are compacted. The rare words still active after `_MAX_ROUNDS` fall
    back to a heap-based algorithm that makes the same merges in the same order.
    """
    piece_ids = np.full(len(symbols), -1, np.int32)
    symbols, positions = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
    offsets = lengths_to_offsets(lengths)
    rule_ids = model.rules(symbols, np.roll(symbols, -1))
    for _ in range(_MAX_ROUNDS):
        if not len(lengths):
            return piece_ids
        rule_ids[offsets[1:] - 1] = -1
        sort_keys = model.ranks[rule_ids] << 32 | np.arange(len(rule_ids))
        min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
        has_merge = min_keys >> 32 != NO_MERGE
        merge_indices = min_keys[has_merge] & 0xFFFFFFFF
        indices_in_word = merge_indices - offsets[:-1][has_merge]

        is_active = np.repeat(has_merge, lengths)
        finished_indices = np.flatnonzero(~is_active)
        piece_ids[positions[finished_indices]] = symbols[finished_indices]
        symbols[merge_indices] = model.merged[rule_ids[merge_indices]]
        is_active[merge_indices + 1] = False
        active_indices = np.flatnonzero(is_active)
        symbols = symbols[active_indices]
        positions = positions[active_indices]
        rule_ids = rule_ids[active_indices]
        lengths = lengths[has_merge] - 1
        offsets = lengths_to_offsets(lengths)

        # Only pairs adjacent to a merged piece change. Pairs that cross a word boundary are
        # cleared at the start of the next round.
        merge_indices = offsets[:-1] + indices_in_word
        rule_ids[merge_indices - 1] = model.rules(
            symbols[merge_indices - 1], symbols[merge_indices]
        )
        rule_ids[merge_indices] = model.rules(
            symbols[merge_indices], symbols.take(merge_indices + 1, mode="clip")
        )

    merge_rules = dict(
        zip(model.pairs.tolist(), zip(model.ranks.tolist(), model.merged.tolist()))
    )
    for start, end in pairwise(offsets):
        piece_ids[positions[start:end]] = _merge_long_word(
            merge_rules, symbols[start:end].tolist()
        )
    return piece_ids


def _merge_long_word(
    merge_rules: dict[int, tuple[int, int]], word: list[int]
) -> list[int]:
    symbols = [-1, *word, -1]
    prev_index = list(range(-1, len(word) + 1))
    next_index = list(range(1, len(word) + 3))
    heap: list[tuple[int, int, int]] = []

    def get_pair_key(left: int) -> int:
        return symbols[left] << 32 | symbols[next_index[left]]

    def push_candidate(left: int) -> None:
        if (pair := get_pair_key(left)) in merge_rules:
            heapq.heappush(heap, (merge_rules[pair][0], left, pair))

    for left in range(1, len(word)):
        push_candidate(left)
    while heap:
        _, left, pair = heapq.heappop(heap)
        if get_pair_key(left) == pair:
            right = next_index[left]
            symbols[left], symbols[right] = merge_rules[pair][1], -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols[1:-1]
