"""The mart registry: how each mart is built from a summary, stored and audited."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokelake.marts import core
from spokelake.marts.conventions import MartConventions
from spokelake.marts.summary import get_station_day_rows
from spokelake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema


@dataclass(frozen=True)
class MartDefinition:
    """A mart. `day` names the date column for refreshes; `control` names the column audits sum."""

    name: str
    build: Callable[[DataFrame, MartConventions], DataFrame]
    schema: StructType
    control: str
    day: str = "date"


MARTS = (
    MartDefinition(
        "station_utilization",
        lambda summary, _: core.station_utilization(get_station_day_rows(summary)),
        schema(
            station_id=STRING,
            name=STRING,
            city=STRING,
            date=DATE,
            readings_count=LONG,
            avg_free_bikes=DOUBLE,
            avg_empty_slots=DOUBLE,
            avg_total_slots=DOUBLE,
            avg_utilization_rate=DOUBLE,
            latest_station_timestamp=TIMESTAMP,
            latest_ingestion_timestamp=TIMESTAMP,
        ),
        control="readings_count",
    ),
    MartDefinition(
        "city_comparison",
        lambda summary, _: core.city_comparison(get_station_day_rows(summary)),
        schema(
            city=STRING,
            date=DATE,
            total_stations=LONG,
            avg_free_bikes=DOUBLE,
            avg_empty_slots=DOUBLE,
            avg_availability_rate=DOUBLE,
            pct_empty_readings=DOUBLE,
            pct_full_readings=DOUBLE,
        ),
        control="total_stations",
    ),
    MartDefinition(
        "city_hourly_trends",
        core.city_hourly_trends,
        schema(
            city=STRING,
            date=DATE,
            hour_of_day=LONG,
            day_of_week=LONG,
            avg_free_bikes=DOUBLE,
            avg_empty_slots=DOUBLE,
            total_free_bikes=LONG,
            active_stations=LONG,
        ),
        control="active_stations",
    ),
    MartDefinition(
        "weekly_trends",
        lambda summary, conventions: core.weekly_trends(
            get_station_day_rows(summary), conventions
        ),
        schema(
            city=STRING,
            week_start=DATE,
            avg_free_bikes=DOUBLE,
            avg_availability_rate=DOUBLE,
            active_stations=LONG,
        ),
        control="active_stations",
        day="week_start",
    ),
    MartDefinition(
        "station_ranking",
        lambda summary, conventions: core.station_ranking(
            get_station_day_rows(summary), conventions
        ),
        schema(
            city=STRING,
            station_id=STRING,
            name=STRING,
            date=DATE,
            avg_free_bikes=DOUBLE,
            avg_empty_slots=DOUBLE,
            avg_availability_rate=DOUBLE,
            reading_count=LONG,
            utilization_rank=LONG,
        ),
        control="utilization_rank",
    ),
)
