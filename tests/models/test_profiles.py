import numpy as np
from pyspark.sql.functions import avg, expr
from pytest import approx

from spokelake.functions.availability import has_observed_fill
from spokelake.functions.times import slot_number
from spokelake.models import queries
from spokelake.models.default_profile import profile_error, with_default_fill_factor
from spokelake.models.fill_profile import to_fill_profile, learn_fill_profile
from spokelake.models.rhythm import get_trailing_window_start_slot
from spokelake.plans.backfill import backfill_from_profile
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.tables import read_readings
from tests.builders import at, reading, readings, collect_rows, table


def test_default_fill_factors_match_hand_computed_values(spark):
    cases = [
        ("Large", at(hours=7), 0.25),
        ("Small", at(hours=4), 0.85),
        ("Small", at(hours=12), 0.5),
        ("Small", at(15, hours=12), approx(0.55, abs=1e-6)),
        ("Small", at(days=5), 0.7 + 0.1),
        ("Small", at(days=5, hours=12), 0.3),
    ]
    df = table(spark, "city string, instant timestamp", [case[:2] for case in cases])
    major_cities_df = table(spark, "city string", [("Large",), ("Large",), ("small",)])
    assert (
        collect_rows(with_default_fill_factor(df, major_cities_df, "instant")) == cases
    )


def test_learned_profile_ignores_holdout_days_and_is_usable_for_backfill(
    spark, tmp_path
):
    history_df = readings(
        spark,
        reading(bikes=2, docks=6),
        reading(bikes=-1, docks=6),
        reading(bikes=8, docks=0, when=at(days=1)),
        reading(city="Too new", when=at(days=1)),
    )
    profile_df = learn_fill_profile(
        history_df, get_trailing_window_start_slot(history_df, 1), days=1
    )
    assert collect_rows(profile_df) == [
        ("Alton", at(30 * slot, days=1), None if slot else 1.0, 0.25)
        for slot in range(48)
    ]

    raw = RawFolder(spark, str(tmp_path / "raw"))
    backfill_from_profile(history_df, to_fill_profile(profile_df), raw)
    assert collect_rows(raw.read(), "free_bikes", "empty_slots") == [(2, 6)] * 48


def test_learned_profile_beats_city_mean_baseline(spark, medium_dir):
    history_df = read_readings(spark, medium_dir)
    slot = slot_number("ingestion_timestamp")
    city_means_df = (
        history_df.where(
            has_observed_fill() & (slot < get_trailing_window_start_slot(history_df, 7))
        )
        .groupBy("city", slot)
        .agg(expr("sum(free_bikes) / sum(free_bikes + empty_slots) AS fill"))
        .groupBy("city")
        .agg(avg("fill").alias("usual"))
    )
    profile_df = queries.learn_fill_profile(spark, medium_dir).join(
        city_means_df, "city", "full"
    )
    result = profile_df.toArrow().to_pandas()

    assert (result.groupby("city").instant.nunique() == 336).all()
    assert result.factor.between(0, 1).all()
    errors = result[["factor", "usual"]].sub(result.observed_fill, axis=0)
    rmse = np.sqrt((errors**2).mean())
    assert rmse.factor <= 0.9 * rmse.usual


def test_profile_error_uses_only_readings_with_observed_fill(spark):
    counts = [(9, 1), (1, 1), (0, 0), (-1, 5), (None, 5)]
    rows = [
        reading("a", *pair, city=city) for pair in counts for city in ("Alton", "Major")
    ]
    errors_df = profile_error(
        readings(spark, *rows), table(spark, "city string", [("Major",)])
    )
    assert collect_rows(errors_df) == [
        ("Alton", False, 0, 2, approx(0.7), approx(0.7), approx(0.2)),
        ("Major", False, 0, 2, approx(0.7), approx(0.6), approx(0.2)),
    ]
