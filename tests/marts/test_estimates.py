"""Test the approximate reports against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, length
from pytest import approx

from spokelake.marts import estimates, queries
from spokelake.sources.tables import read_readings
from tests.builders import at, reading, readings, collect_rows


@pytest.fixture(scope="module")
def history():
    """Return readings for one large and two small cities, with duplicates and invalid counts."""
    rng = Random(6)
    rows = [
        reading(
            str(rng.randrange(n_stations)),
            bikes=rng.choice([None, -1, *range(30)]),
            docks=rng.choice([None, *range(9)]),
            when=at(days=rng.randrange(9)),
            slots=rng.choice([None, 0, 17, 23]),
            city=city,
        )
        for city, n_stations in (("Alton", 12_000), ("", 20), ("Bray", 1))
        for _ in range(2 * n_stations)
    ]
    return rows + rows[-30:]


def week_of(row):
    return row["date"] - timedelta(days=row["date"].weekday())


def test_approx_active_stations_are_within_five_percent(spark, history):
    stations_by_group = defaultdict(list)
    for row in history:
        for area in (("all", "all"), ("city", row["city"])):
            for period in ("all", str(week_of(row))):
                stations_by_group[*area, period].append(
                    (row["city"], row["station_id"])
                )

    sketches_df = estimates.build_daily_station_sketches(readings(spark, *history))
    assert collect_rows(estimates.approx_active_stations(sketches_df)) == [
        (*key, len(stations), approx(len(set(stations)), rel=0.05))
        for key, stations in sorted(stations_by_group.items())
    ]
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_fill_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, history
):
    fill_rates = defaultdict(list)
    for row in history:
        bikes = row["free_bikes"]
        docks = row["empty_slots"]
        capacity = row["slots"]
        if capacity is None and None not in (bikes, docks):
            capacity = bikes + docks
        if capacity and bikes is not None:
            fill_rates[row["city"], week_of(row)].append(bikes / capacity)

    results = collect_rows(estimates.approx_fill_quantiles(readings(spark, *history)))
    assert [row[:3] for row in results] == sorted(
        (*key, len(rates)) for key, rates in fill_rates.items()
    )
    for city, week, count, *quantiles in results:
        rates, tolerance = sorted(fill_rates[city, week]), 0.01 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(rates, value) + 1
            max_rank = bisect_right(rates, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_stratified_sample_is_subset_of_input_and_independent_of_row_order(
    spark, history
):
    columns = [
        "city",
        "date",
        "station_id",
        "ingestion_timestamp",
        "free_bikes",
        "empty_slots",
    ]
    sample_df = estimates.dashboard_sample(readings(spark, *history))
    reordered_sample_df = estimates.dashboard_sample(
        readings(spark, *reversed(history)).repartition(3)
    )
    assert collect_rows(sample_df) == collect_rows(reordered_sample_df)
    assert Counter(collect_rows(sample_df, *columns)) <= Counter(
        tuple(r[c] for c in columns) for r in history
    )

    stratum_sizes = Counter((row["city"], row["date"]) for row in history)
    assert collect_rows(sample_df, "city", "date", "sample_no", "weight") == [
        (*stratum, i + 1, size / min(size, 50))
        for stratum, size in sorted(stratum_sizes.items())
        for i in range(min(size, 50))
    ]


def test_duplicate_rows_have_equal_sampling_probability(spark):
    days = [at(days=day) for day in range(60)]
    duplicate_rows = [reading("copied", when=day) for day in days] * 100
    unique_rows = [reading(str(i), when=day) for day in days for i in range(200)]
    sample_df = estimates.dashboard_sample(
        readings(spark, *duplicate_rows, *unique_rows)
    )
    assert sample_df.filter("station_id = 'copied'").count() / (50 * 60) == approx(
        1 / 3, abs=0.03
    )


def test_weighted_sample_mean_approximates_population_mean(spark, medium_dir):
    sample_df = queries.dashboard_sample(spark, medium_dir).filter(
        "free_bikes IS NOT NULL"
    )
    estimated_mean = sample_df.selectExpr(
        "sum(weight * free_bikes) / sum(weight)"
    ).first()[0]
    exact_mean = read_readings(spark, medium_dir).agg(avg("free_bikes")).first()[0]
    assert estimated_mean == approx(exact_mean, rel=0.05)
