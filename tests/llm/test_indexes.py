"""The structures that tasks build, against their definitions."""

from fractions import Fraction
from itertools import combinations
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokelake.llm.arrays import lengths_to_offsets
from spokelake.llm.fm_index import FmIndex
from spokelake.llm.signature_tree import SignatureTree, merge_labels
from spokelake.llm.suffix_array import build_permuted_lcp, build_suffix_array

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
sequences = st.lists(st.integers(0, 3), max_size=40)


def flatten_with_offsets(lists):
    flat = np.array([item for items in lists for item in items], np.int64)
    return flat, lengths_to_offsets([len(items) for items in lists])


def check_suffix_array(text):
    order = build_suffix_array(np.array(text, np.uint8))
    assert order.tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    shared = build_permuted_lcp(np.array(text, np.uint8), order)[order]
    pairs = zip(order, order[1:])
    assert shared[1:].tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in pairs
    ]


@hypothesis_settings
@given(sequences)
def test_suffixes_are_sorted_and_their_common_prefixes_known(text):
    check_suffix_array(text)


@pytest.mark.parametrize(
    "text",
    [[0] * 700, [255, 0, 7] * 300, Random(1).choices(range(4), k=900) * 2],
    ids=["one symbol", "periodic", "doubled"],
)
def test_long_repetitive_texts_are_sorted(text):
    check_suffix_array(text)


@hypothesis_settings
@given(
    st.lists(sequences.filter(len), min_size=1, max_size=4),
    st.lists(sequences, max_size=3),
)
def test_matching_statistics_are_the_longest_matches(indexed, asked):
    asked = [*asked, [9, *indexed[0], 9]]
    index = FmIndex(
        *flatten_with_offsets(indexed), doubled=np.arange(len(indexed)) == 1
    )
    suffixes = [
        text[start:] for text in [*indexed, *indexed[1:2]] for start in range(len(text))
    ]
    matches = [
        sorted(
            [0, 0, *(len(commonprefix([text[start:], suffix])) for suffix in suffixes)]
        )
        for text in asked
        for start in range(len(text))
    ]
    for occurrences in (1, 2):
        found = index.matching_statistics(*flatten_with_offsets(asked), occurrences)
        assert found.tolist() == [lengths[-occurrences] for lengths in matches]


def make_near_duplicates(random, families, copies, size):
    sets = []
    for _ in range(families):
        base = random.sample(range(100_000), random.randint(1, size))
        for _ in range(copies):
            kept = random.sample(base, len(base) - random.randint(0, len(base) // 6))
            sets.append(
                sorted({*kept, *random.sample(range(100_000), random.randint(0, 3))})
            )
    return sets


def build_signature_tree(sets, threshold):
    tokens, bounds = flatten_with_offsets(sets)
    return SignatureTree(tokens, np.diff(bounds), threshold)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)], ids=str
)
@pytest.mark.parametrize(("families", "copies"), [(1, 1), (1, 200), (80, 4)])
def test_the_tree_finds_each_similar_pair_once(families, copies, threshold):
    sets = make_near_duplicates(Random(families), families, copies, 120)
    pairs = build_signature_tree(sets, threshold).similar_pairs(np.arange(len(sets)))
    found = sorted(tuple(sorted(pair)) for step in pairs for pair in zip(*step))
    assert found == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(map(set, sets)), 2)
        if len(a & b) >= threshold * len(a | b)
    ]


def test_connecting_near_copies_does_not_visit_all_their_pairs():
    sets = [[*range(50), 100 + number] for number in range(5000)]
    labels, compared = np.arange(len(sets)), 0
    for one, other in build_signature_tree(sets, Fraction(9, 10)).similar_pairs(labels):
        compared += len(one)
        merge_labels(labels, one, other)
    assert not labels.any()
    assert compared < 100 * len(sets)
