"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from spokelake.query_index import get_all_queries
from tests.builders import get_executed_plan

COUNT_COLUMNS = {"city", "station_id", "free_bikes", "empty_slots"}
POLL_COLUMNS = COUNT_COLUMNS | {"ingestion_timestamp"}

# Query name -> (expected scan columns, maximum number of shuffles).
QUERY_BUDGETS = {
    "city_comparison": (COUNT_COLUMNS | {"date"}, 2),
    "weekly_trends": (COUNT_COLUMNS | {"date"}, 2),
    "city_hourly_trends": (COUNT_COLUMNS | {"date", "timestamp"}, 3),
    "station_utilization": (POLL_COLUMNS | {"date", "name", "slots", "timestamp"}, 1),
    "most_and_least_used_stations": (COUNT_COLUMNS | {"date", "name"}, 2),
    "station_flows": (POLL_COLUMNS, 2),
    "time_weighted_service": (POLL_COLUMNS, 2),
    "stuck_stations": (POLL_COLUMNS, 3),
    "resample_half_hours": (POLL_COLUMNS, 3),
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled, so full, final plans are available without execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize("name", QUERY_BUDGETS)
def test_plan_has_single_pruned_scan_bounded_shuffles_and_no_python_udfs(
    session, small_dir, name
):
    plan = get_executed_plan(get_all_queries()[name](session, small_dir))
    expected_columns, max_shuffles = QUERY_BUDGETS[name]

    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert len(re.findall(r"- Exchange ", plan)) <= max_shuffles
    assert "Python" not in plan and "SinglePartition" not in plan


def test_top_n_limit_is_applied_before_shuffle(session, small_dir):
    plan = get_executed_plan(
        get_all_queries()["most_and_least_used_stations"](session, small_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_invalid_count_filter_is_pushed_down_to_scan(session, small_dir):
    plan = get_executed_plan(get_all_queries()["station_flows"](session, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(free_bikes,0\)", plan)
