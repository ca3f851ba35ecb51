from functools import partial
from pathlib import Path

from spokelake.marts.conventions import LOCAL_CONVENTIONS
from spokelake.marts.definitions import MARTS
from spokelake.marts.staging import stage_readings
from spokelake.marts.summary import summarize_readings
from spokelake.operators import shuffles
from spokelake.streaming.live_marts import LiveMarts
from spokelake.streaming.live_tables import (
    CityWindowsTable,
    CurrentStateTable,
    ObservationsTable,
)
from tests.builders import (
    at,
    list_data_files,
    get_executed_plan,
    reading,
    readings,
    collect_rows,
)
from tests.comparison import assert_same_rows
from tests.costs import measure_cost, generate_readings


def test_live_marts_match_rebuild_and_skip_unchanged_partitions(
    spark, tmp_path, deliver
):
    marts = LiveMarts(spark, str(tmp_path / "marts"))
    reports = []
    start_query = partial(marts.start, on_checks=reports.append)
    initial_rows = [
        reading("a"),
        reading("b", 1, when=at(days=1)),
        reading(bikes=None, when=at(days=7)),
    ]
    late_rows = [reading("a"), reading("c", 0, timestamp="soon")]

    def assert_matches_rebuild(rows):
        summary_df = summarize_readings(stage_readings(readings(spark, *rows)))
        for mart in MARTS:
            assert_same_rows(
                marts.mart(mart.name), mart.build(summary_df, LOCAL_CONVENTIONS)
            )

    deliver(start_query, readings(spark, *initial_rows))
    assert_matches_rebuild(initial_rows)
    other_day_files = {
        file
        for file in list_data_files(tmp_path / "marts")
        if "=2024-01-01" not in str(file)
    }

    deliver(start_query, readings(spark, *late_rows), twice=True)
    assert_matches_rebuild(initial_rows + late_rows)
    assert other_day_files < list_data_files(tmp_path / "marts")
    assert [sum(report.failures.values()) for report in reports] == [1, 2, 2]


def test_late_reading_is_counted_but_does_not_overwrite_current_state(
    spark, tmp_path, deliver
):
    state = CurrentStateTable(spark, str(tmp_path / "state"), buckets=2)
    deliver(
        state.start, readings(spark, reading("a", 1, when=at(30)), reading("b", None))
    )
    deliver(state.start, readings(spark, reading("a", 9), reading("a", 9)), twice=True)
    assert collect_rows(
        state.read(), "station_id", "free_bikes", "first_seen", "readings"
    ) == [
        ("a", 1, at(0), 3),
        ("b", None, at(0), 1),
    ]


def test_windows_are_updated_by_arbitrarily_late_readings(spark, tmp_path, deliver):
    windows = CityWindowsTable(spark, str(tmp_path / "windows"))
    deliver(
        windows.start, readings(spark, reading(bikes=4), reading(when=at(days=400)))
    )
    deliver(windows.start, readings(spark, reading(bikes=0, when=at(90))), twice=True)
    window_rows = collect_rows(
        windows.read(), "window_start", "readings", "avg_free_bikes"
    )
    assert window_rows[:-4] == [
        *((at(minute), 1, 4) for minute in (-90, -60, -30)),
        (at(0), 2, 2),
        *((at(minute), 1, 0) for minute in (30, 60, 90)),
    ]


def test_stale_reading_lookup_filters_stored_rows_without_shuffle(
    spark, tmp_path, deliver
):
    observations = ObservationsTable(spark, str(tmp_path / "observations"))
    same_day_rows = [
        reading(city=city, when=at(m))
        for city in ("Alton", "Bray")
        for m in (0, 30, 60)
    ]
    deliver(observations.start, readings(spark, *same_day_rows))

    stale_df = stage_readings(readings(spark, reading(when=at(30)))).withColumnRenamed(
        "date", "day"
    )
    candidates_df = observations.stored_around(stale_df)
    assert "hashpartitioning" not in get_executed_plan(candidates_df)
    assert collect_rows(candidates_df, "city", "station_timestamp") == [
        ("Alton", at(30))
    ]


def test_observations_are_deduplicated_and_scratch_tables_are_cleaned_up(
    spark, tmp_path, deliver
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(scratch_dir.iterdir())
    observations = ObservationsTable(spark, str(tmp_path / "observations"))
    duplicate_with_tz_offset = reading(
        bikes=None, when=at(days=9), timestamp="2024-01-01T02:00:00+02:00"
    )

    deliver(
        observations.start,
        readings(spark, reading(bikes=None), reading(timestamp="soon")),
    )
    deliver(
        observations.start,
        readings(spark, duplicate_with_tz_offset, *[reading(bikes=1)] * 2),
        twice=True,
    )
    assert collect_rows(observations.read(), "station_timestamp", "free_bikes") == [
        (at(0), None),
        (at(0), 1),
    ]
    assert set(scratch_dir.iterdir()) == tables_before


def test_observations_are_shuffled_once_when_a_day_spans_multiple_tasks(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 1000)
    observations = ObservationsTable(spark, str(tmp_path / "observations"))
    cost = measure_cost(
        spark,
        lambda: deliver(observations.start, generate_readings(spark, 100, polls=48)),
    )
    assert cost.shuffled_rows < 1.1 * 100 * 48

    deliver(observations.start, generate_readings(spark, 100, polls=50))
    assert (
        observations.read().count()
        == observations.read().distinct().count()
        == 100 * 50
    )


def test_current_state_does_not_buffer_every_reading_in_memory(
    spark, tmp_path, deliver
):
    state = CurrentStateTable(spark, str(tmp_path / "state"), buckets=2)
    readings_df = generate_readings(spark, stations=20, polls=50_000).drop(
        "extra", "timestamp"
    )
    assert (
        measure_cost(spark, lambda: deliver(state.start, readings_df)).stage_memory
        < 50 * 20 * 50_000
    )
    assert (
        collect_rows(state.read(), "last_seen", "readings")
        == [(at(30 * 49_999), 50_000)] * 20
    )
