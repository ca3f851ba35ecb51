"""Test byte- and word-level substring deduplication against brute-force window counts."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from spokelake.llm.substring_dedup import remove_repeated_passages
from spokelake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_rows_with_ids,
    prose,
    collect_records,
    split_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    passage = prose(rng, 90)
    base_text = prose(rng, 200)
    long_text = prose(rng, 30_000)
    texts = [prose(rng, 150), *EDGE_CASE_TEXTS, long_text + long_text[5000:5600]]
    texts += [prose(rng, 20) + passage + prose(rng, 20) for _ in range(30)]
    texts += [replace_random_words(rng, base_text, 2) for _ in range(40)]
    text_to_split = prose(rng, 50)
    return make_rows_with_ids(
        [
            *texts,
            text_to_split,
            text_to_split[:150],
            text_to_split[150:],
            passage.replace(" ", "\t "),
        ]
    )


def compute_repeat_coverage(sequences, window):
    """Map each distinct sequence to a boolean mask of positions covered by a repeated window."""
    window_counts = Counter(
        s[i : i + window] for s in sequences for i in range(len(s) - window + 1)
    )
    coverage = {}
    for sequence in sequences:
        mask = coverage[sequence] = [False] * len(sequence)
        for i in range(len(sequence) - window + 1):
            if window_counts[sequence[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return coverage


def spans(mask):
    runs = (
        list(run)
        for is_covered, run in groupby(range(len(mask)), mask.__getitem__)
        if is_covered
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def get_uncovered_items(sequence, mask):
    return [item for item, is_covered in zip(sequence, mask) if not is_covered]


@pytest.mark.parametrize(
    ("length", "limits"),
    [(400, {}), (25, {"shard_bytes": 4000, "passages_per_anchor": 4})],
    ids=["one shard", "crowded shards"],
)
def test_removes_all_bytes_in_repeated_substrings(spark, rows, length, limits):
    coverage = compute_repeat_coverage(
        [(text or "").encode() for _, text in rows], length
    )
    results = collect_records(
        remove_repeated_bytes(documents(spark, rows), length, **limits)
    )
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    for row in results:
        text_bytes = (row["text"] or "").encode()
        assert (row["n_bytes"], row["n_removed"]) == (
            len(text_bytes),
            sum(coverage[text_bytes]),
        )
        assert row["removed_spans"] == spans(coverage[text_bytes])
        assert row["kept_bytes"] == bytes(
            get_uncovered_items(text_bytes, coverage[text_bytes])
        )


@pytest.mark.parametrize(
    ("window", "limits"),
    [(35, {}), (6, {"shard_words": 500, "passages_per_anchor": 4})],
    ids=["one shard", "crowded shards"],
)
def test_removes_all_words_in_repeated_windows(spark, rows, window, limits):
    coverage = compute_repeat_coverage(
        [tuple(split_words(text)) for _, text in rows], window
    )
    results = collect_records(
        remove_repeated_passages(documents(spark, rows), window, False, **limits)
    )
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    for row in results:
        words = tuple(split_words(row["text"]))
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(coverage[words]))
        assert row["removed_spans"] == spans(coverage[words])
        assert row["kept_text"] == " ".join(get_uncovered_items(words, coverage[words]))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " lone\twords  stay\n"), (2, "one  two\nx y z\tthree"), (3, "x\ny z")]
    results = collect_records(
        remove_repeated_passages(documents(spark, rows), window=3)
    )
    assert {row["doc_id"]: row["kept_text"] for row in results} == {
        1: " lone\twords  stay\n",
        2: "one  two\nthree",
        3: "",
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_rejects_zero_length_window(spark, remove):
    assert collect_records(remove(documents(spark, []))) == []
    with pytest.raises(ValueError, match="window"):
        remove(documents(spark, []), 0)
