"""Tests for flat record validation. The records are synthetic and most are deliberately invalid."""

import json

from spokelake.ingestion.flat_records import (
    validate_flat_records,
    filter_valid_readings,
    rejected_records,
)
from tests.builders import MISSING, changed, reading, readings, collect_rows, table
from tests.comparison import assert_same_rows


def line(**overrides):
    record = reading(ingestion_timestamp="2023-12-31T19:00:00-05:00", date=MISSING)
    return json.dumps(changed(record, overrides))


def test_records_are_validated_independently(spark):
    valid_line = line(station_id=5, id="b", free_bikes="7", extra={"any": 1})
    bad_field_by_line = {
        None: "line",
        "[]": "line",
        valid_line[:-1]: "line",
        line(name=None, city=None): "name",
        line(empty_slots=MISSING): "empty_slots",
        line(ingestion_timestamp="2024", city=None): "ingestion_timestamp",
        line(extra="{}"): "extra",
    }
    records_df = table(
        spark,
        "record_id long, line string",
        list(enumerate([valid_line, *bad_field_by_line])),
    )
    validated_df = validate_flat_records(records_df)

    assert (
        dict(collect_rows(rejected_records(validated_df), "line", "bad_field"))
        == bad_field_by_line
    )
    expected = reading(station_id="b", bikes=7, extra='{"any":1}')
    assert_same_rows(filter_valid_readings(validated_df), readings(spark, expected))
