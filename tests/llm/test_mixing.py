"""Test source mixing against a reference that redistributes the budget iteratively."""

from collections import Counter
from itertools import accumulate, cycle
from random import Random

import pytest
from pytest import approx

from spokelake.llm.mixing import mix_sources, named_weights, repeating_weights
from tests.builders import get_executed_plan, collect_rows
from tests.llm.corpora import documents, collect_records, split_words

MAX_DOCUMENT_LENGTH = 30
SOURCE_SIZES = {"Z": 40, "a": 900, "é": 250, "😀": 10, None: 300}


@pytest.fixture(scope="module")
def rows():
    rng = Random(8)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [
        (n, "w\t" * rng.randint(1, MAX_DOCUMENT_LENGTH), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (None, "no id", "a"),
        (-1, None, "a"),
        (-2, " ", "Z"),
        *[(-3, "twice", "é")] * 2,
    ]


def run_mix_sources(spark, rows):
    corpus_df = documents(spark, rows, "source string")
    return mix_sources(
        corpus_df, repeating_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return run_mix_sources(spark, rows)


def redistribute_budget(word_counts):
    weights = dict(zip(SOURCE_SIZES, cycle([3, 1, 2])))
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(word_counts.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            del weights[source]


def test_each_source_is_within_two_documents_of_its_target(mix, rows):
    word_counts = Counter()
    sampled_word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    targets = redistribute_budget(word_counts)
    report = mix.report().collect()
    assert len(report) == len(rows)
    for row in report:
        assert (row.source_size, row.target) == (
            word_counts[row.source],
            approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_word_counts[row.source] += row.taken
    assert sampled_word_counts == approx(targets, abs=2 * MAX_DOCUMENT_LENGTH)


def test_offsets_are_contiguous_and_sources_are_interleaved(mix):
    sampled_rows = sorted(
        collect_records(mix.documents()), key=lambda row: row["mix_offset"]
    )
    size_by_offset = Counter()
    for row in sampled_rows:
        size_by_offset[row["mix_offset"]] += len(split_words(row["text"]))
    assert list(size_by_offset) == [0, *accumulate(size_by_offset.values())][:-1]
    assert sum(size_by_offset.values()) == sum(
        taken for (taken,) in collect_rows(mix.report(), "taken")
    )
    assert {row["source"] for row in sampled_rows[:40]} == SOURCE_SIZES.keys()
    assert "Python" not in get_executed_plan(
        mix.documents()
    ) and "Arrow" not in get_executed_plan(mix.documents())


def test_result_is_independent_of_input_row_order(spark, mix, rows):
    assert collect_rows(run_mix_sources(spark, rows[::-1]).report()) == collect_rows(
        mix.report()
    )


def test_source_without_weight_is_excluded(spark):
    corpus_df = documents(
        spark, [(1, "a " * 300_000, "kept"), (2, "b b", "other")], "source string"
    )
    mix = mix_sources(corpus_df, named_weights({"kept": 1}))
    assert collect_rows(mix.report(), "id", "target", "taken") == [
        (1, 300_000, 300_000),
        (2, 0, 0),
    ]


def test_empty_input_produces_empty_mix(spark):
    mix = run_mix_sources(spark, [])
    assert collect_records(mix.documents()) == collect_rows(mix.report()) == []
