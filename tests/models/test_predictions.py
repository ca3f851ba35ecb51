"""Test model accuracy on held-out readings and check that those readings do not leak."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, inline_outer
from pytest import approx

from spokelake.activity.timeline import slot_readings
from spokelake.functions.times import SLOT_DURATION
from spokelake.models import queries
from spokelake.models.forecasts import forecast_free_bikes, predict_empty_station
from spokelake.models.imputation import impute_gaps, impute_with_holdout
from spokelake.models.rhythm import smooth_by_period
from spokelake.operators import shuffles
from spokelake.sources.tables import write_table
from spokelake.sql_definitions import sql_definition
from tests.builders import MONDAY, at, reading, readings, collect_rows
from tests.comparison import assert_same_table, run_sql
from tests.costs import measure_cost, generate_readings

MONDAY_SLOT = int(MONDAY.timestamp() // SLOT_DURATION.total_seconds())


def capped_rmse(predicted, actual):
    return np.sqrt((np.minimum(abs(predicted - actual), 10) ** 2).mean())


def make_slot_readings(spark, counts_by_station):
    """Build half-hourly readings, starting on Monday, from each station's bike counts."""
    rows = [
        reading(station, bikes, when=at(30 * slot))
        for station, counts in counts_by_station.items()
        for slot, bikes in enumerate(counts)
    ]
    return slot_readings(readings(spark, *rows))


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    actual = queries.forecast_free_bikes(spark, medium_dir).toArrow()
    expected_sql = sql_definition("readings_an_hour_apart")
    assert_same_table(actual.drop("predicted_bikes"), run_sql(expected_sql, medium_dir))

    result = actual.to_pandas()
    assert (
        np.isfinite(result.predicted_bikes).all()
        and (result.predicted_bikes >= 0).all()
    )
    baseline_rmse = capped_rmse(result.earlier_bikes, result.actual_bikes)
    assert (
        capped_rmse(result.predicted_bikes, result.actual_bikes) <= 0.9 * baseline_rmse
    )


def test_empty_station_probability_meets_auc_and_brier_score_thresholds(
    spark, medium_dir
):
    actual = queries.predict_empty_station(spark, medium_dir).toArrow()
    expected_sql = sql_definition("emptied_within_an_hour")
    assert_same_table(actual.drop("probability"), run_sql(expected_sql, medium_dir))

    result = actual.to_pandas()
    probability = result.probability
    labels = result.ran_empty
    roc_auc = (probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert probability.between(0, 1).all()
    assert roc_auc >= 0.9
    assert ((probability - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)


def test_imputation_beats_forward_fill_baseline(spark, medium_dir):
    actual = queries.impute_missed_polls(spark, medium_dir).toArrow()
    expected_sql = sql_definition("hidden_slots")
    assert_same_table(actual.drop("estimated_bikes"), run_sql(expected_sql, medium_dir))

    slots = run_sql(sql_definition("slot_readings"), medium_dir).to_pandas()
    result = slots.merge(
        actual.to_pandas().assign(
            slot_start=lambda df: df.slot_start.dt.tz_convert(None)
        ),
        how="outer",
    ).sort_values("slot_start")
    observed_bikes = result.free_bikes.where(result.estimated_bikes.isna())
    forward_filled = observed_bikes.groupby([result.city, result.station_id]).ffill()
    assert (
        np.isfinite(actual["estimated_bikes"]).all()
        and result.estimated_bikes.min() >= 0
    )
    rmse = capped_rmse(result.estimated_bikes, result.actual_bikes)
    assert rmse <= 0.7 * capped_rmse(forward_filled, result.actual_bikes)


@pytest.mark.parametrize("model", [forecast_free_bikes, predict_empty_station])
def test_prediction_ignores_readings_within_forecast_horizon(spark, model):
    rng = Random(9)
    series = {station: rng.choices(range(4), k=200) for station in "abc"}
    series["new"] = [None] * 150 + rng.choices([1, 255], k=50)

    def predict(counts_by_station):
        result_df = model(
            make_slot_readings(spark, counts_by_station), MONDAY_SLOT + 144
        )
        return collect_rows(
            result_df, "station_id", "slot_start", result_df.columns[-1]
        )

    before = predict(series)
    assert {station for station, *_ in before} == set(series)
    for cutoff in (143, 180):
        after = predict(
            {name: counts[:cutoff] + [9] * 20 for name, counts in series.items()}
        )
        unaffected_until = at(30 * (cutoff + 1))
        assert [row for row in after if row[1] <= unaffected_until] == [
            (station, start, approx(value, abs=1e-6))
            for station, start, value in before
            if start <= unaffected_until
        ]


def test_predicts_without_training_data(spark):
    slots_df = make_slot_readings(spark, {"a": [1, None, 0, 4, 2]})
    assert collect_rows(
        forecast_free_bikes(slots_df, MONDAY_SLOT), "predicted_bikes"
    ) == [(0,), (1,)]
    assert collect_rows(
        predict_empty_station(slots_df, MONDAY_SLOT), "ran_empty", "probability"
    ) == [(True, 0.25)]


def test_held_out_readings_do_not_leak_into_estimates(spark):
    is_held_out = (col("slot") - MONDAY_SLOT).isin(0, 2, 3)

    def impute(held_out):
        slots_df = make_slot_readings(
            spark, {"a": [held_out, 2, held_out, held_out, None, 10]}
        )
        return collect_rows(
            impute_with_holdout(slots_df, is_held_out).drop("city", "station_id")
        )

    low, high = impute(0), impute(40)
    assert [row[:2] for row in high] == [(at(60), 40), (at(90), 40), (at(120), None)]
    assert (
        [row[2] for row in low]
        == [row[2] for row in high]
        == approx([4, 6, 8], abs=1.5)
    )


def test_imputation_ignores_outlier_before_gap(spark):
    slots_df = make_slot_readings(spark, {"a": [3, 255, None, 3, 3], "alone": [1]})
    assert collect_rows(impute_gaps(slots_df), "estimated_bikes") == [(approx(3),)]


def shuffled_rows_per_reading(spark, model):
    slots_df = slot_readings(generate_readings(spark, stations=20, polls=21 * 48))
    cost = measure_cost(spark, lambda: model(slots_df, MONDAY_SLOT + 14 * 48).toArrow())
    return cost.shuffled_rows / (20 * 21 * 48)


def test_forecast_shuffles_each_reading_about_twice(spark):
    assert shuffled_rows_per_reading(spark, forecast_free_bikes) < 2.5


def test_empty_station_prediction_shuffles_each_reading_about_twice(spark):
    assert shuffled_rows_per_reading(spark, predict_empty_station) < 2.5


@pytest.mark.parametrize(
    "query", [queries.forecast_free_bikes, queries.predict_empty_station]
)
def test_stored_history_is_shuffled_once_into_partitions_sized_by_row_count(
    spark, tmp_path, monkeypatch, query
):
    num_stations, num_polls = 32, 14 * 48
    write_table(
        generate_readings(spark, num_stations, num_polls), tmp_path, "station_readings"
    )
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", num_polls)

    # Each task that builds examples writes one file, so the file count gives the task count.
    files = []
    cost = measure_cost(
        spark, lambda: files.extend(query(spark, str(tmp_path)).inputFiles())
    )
    assert cost.shuffled_rows < 1.05 * num_stations * num_polls
    assert len(files) > num_stations / 2


def test_carried_rows_appear_once_with_smoothed_sums_of_their_period(spark):
    slots_df = make_slot_readings(spark, {"a": [2, 4, *[None] * 46, 6]})
    sums = {"total": col("free_bikes")}
    smoothed_df = smooth_by_period(
        slots_df, ["station_id"], sums, reach=1, carry=["free_bikes"]
    )
    assert collect_rows(
        smoothed_df.select("period", "total", inline_outer("carried"))
    ) == [
        (0, 10, 2),
        (0, 10, 6),
        (1, 8, 4),
        (2, 2, None),
        (47, 4, None),
    ]
