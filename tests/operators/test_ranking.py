import math
from random import Random

import pytest
from pyspark.sql.functions import col, shiftright

from spokelake.operators.ranking import (
    exact_quantile,
    with_rate_rank,
    with_running_count,
)
from tests.builders import collect_rows, table


@pytest.mark.parametrize("nulls_first", [False, True])
@pytest.mark.parametrize(
    "max_sorted_group", [10, 1000], ids=["in bands", "in one window"]
)
def test_rank_is_one_plus_count_of_lower_rates(spark, max_sorted_group, nulls_first):
    rng = Random(2)
    tied_rates = [None, 0.0, -0.0, 0.5, math.nextafter(0.5, 1), 1.0, -3.0, 255.0]
    keys = rng.choices(["hot", "hot", "cold", None], k=300)
    rows = [
        (i, key, rng.choice([rng.random(), *tied_rates])) for i, key in enumerate(keys)
    ]

    def sort_key(rate):
        return (-math.inf if nulls_first else math.inf) if rate is None else rate

    ranked_df = with_rate_rank(
        table(spark, "number long, key string, rate double", rows),
        ["key"],
        "rate",
        "rank",
        nulls_first,
        max_sorted_group,
    )
    assert collect_rows(ranked_df) == [
        (
            row_id,
            key,
            rate,
            1 + sum(k == key and sort_key(r) < sort_key(rate) for _, k, r in rows),
        )
        for row_id, key, rate in rows
    ]


def test_quantiles_from_running_counts_are_exact(spark):
    rng = Random(3)
    groups = {
        size: sorted(rng.choices(range(-20, 20), k=size))
        for size in (1, 2, 19, 20, 101)
    }
    rows = [(size, value) for size, group in groups.items() for value in group]
    histogram_df = (
        table(spark, "size long, value long", rows).groupBy("size", "value").count()
    )
    bucket = shiftright("value", 3)
    quantiles_df = (
        with_running_count(histogram_df, ["size"], "value", bucket, col("count"))
        .groupBy("size")
        .agg(exact_quantile("value", 1, 2), exact_quantile("value", 95, 100))
    )
    assert collect_rows(quantiles_df) == [
        (size, group[(size + 1) // 2 - 1], group[(95 * size + 99) // 100 - 1])
        for size, group in groups.items()
    ]
