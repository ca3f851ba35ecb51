"""Station coordinates derived from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokelake.functions.sphere import POSITION_COLUMNS, has_valid_position
from spokelake.operators.rows import get_latest_values
from spokelake.schemas import STATION_KEY


def get_latest_station_positions(readings: DataFrame) -> DataFrame:
    """Return each station's latest valid coordinates, excluding stations that have none."""
    valid_readings = readings.filter(has_valid_position())
    return get_latest_values(
        valid_readings, STATION_KEY, "ingestion_timestamp", POSITION_COLUMNS
    )
