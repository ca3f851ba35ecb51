"""Compare the blockwise operators with plain Python loops over each key's full history."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from spokelake.operators.sequences import runs, with_next_row
from tests.builders import at, collect_rows, table

BLOCK_DURATIONS = [timedelta(minutes=1), timedelta(minutes=30), timedelta(days=1)]
EVENT_SCHEMA = "key string, time timestamp, value long"


@pytest.fixture(scope="module")
def events():
    rng = Random(1)
    event_counts = {"hot": 300, "sparse": 9, "single": 1, None: 12}
    return [
        (key, at(minute), rng.choice([1, 1, 1, 1, 2, None]))
        for key, count in event_counts.items()
        for minute in sorted(rng.sample(range(-400, 400), count))
    ]


def group_events_by_key(events):
    return [list(history) for _, history in groupby(events, key=lambda event: event[0])]


@pytest.mark.parametrize("block", BLOCK_DURATIONS, ids=str)
def test_with_next_row_matches_reference(spark, events, block):
    result_df = with_next_row(
        table(spark, EVENT_SCHEMA, events), ["key"], "time", ["value"], block
    )
    expected = [
        (*event, *next_event[1:])
        for history in group_events_by_key(events)
        for event, next_event in zip(history, [*history[1:], (None, None, None)])
    ]
    actual = collect_rows(result_df, "key", "time", "value", "next.time", "next.value")
    assert sorted(actual, key=expected.index) == expected


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=4)], ids=str)
@pytest.mark.parametrize("block", BLOCK_DURATIONS, ids=str)
def test_runs_match_reference(spark, events, block, max_gap):
    expected = []
    for history in group_events_by_key(events):
        start = 0
        for end, (key, time, value) in enumerate(history, 1):
            _, next_time, next_value = (
                history[end] if end < len(history) else (None, None, None)
            )
            if (
                not next_time
                or next_value != value
                or (max_gap and next_time - time > max_gap)
            ):
                expected.append(
                    (key, value, history[start][1], time, end - start, next_time)
                )
                start = end

    runs_df = runs(
        table(spark, EVENT_SCHEMA, events),
        ["key"],
        "time",
        ["value"],
        max_gap,
        block=block,
    )
    assert sorted(collect_rows(runs_df), key=expected.index) == expected


def test_filter_pushdown_keeps_long_runs_that_span_blocks(spark, events):
    events_df = table(spark, EVENT_SCHEMA, events)
    is_long = col("length") >= 4
    pushdown_df = runs(
        events_df,
        ["key"],
        "time",
        ["value"],
        wanted=is_long,
        block=timedelta(minutes=20),
    )
    post_filtered_df = runs(events_df, ["key"], "time", ["value"]).filter(is_long)
    assert collect_rows(pushdown_df) == collect_rows(post_filtered_df) != []
