from datetime import UTC, datetime

from pyspark.sql.functions import col

from spokelake.functions import times
from tests.builders import collect_rows, table


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parses_only_full_iso_timestamps(spark):
    cases = {
        "2024-01-01T09:00:00Z": utc(2024, 1, 1, 9),
        "2024-01-01 09:00:00": utc(2024, 1, 1, 9),
        "2024-01-01T09:00:00+02:00": utc(2024, 1, 1, 7),
        "2024-01-01T22:00:00.5-05:30": utc(2024, 1, 2, 3, 30, 0, 500_000),
        "2024-02-29T09:00:00.999999999": utc(2024, 2, 29, 9, 0, 0, 999_999),
        # This time falls in a DST gap in the test session's time zone.
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-01-01",
        "1704099600",
        "2024-1-1T09:00:00",
        "2023-02-29T09:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T09:00:60",
        "2024-01-01T09:00:00.",
        "2024-01-01T09:00:00-05:00Z",
        "2024-01-01T09:00:00+0200",
        "2024-01-01T09:00:00 UTC",
        " 2024-01-01T09:00:00",
        "2024-01-01T09:00:00\n",
        "0000-01-01T00:00:00",
    ]
    cases |= dict.fromkeys(invalid)
    df = table(spark, "text string", [(text,) for text in cases])
    assert dict(collect_rows(df.select("text", times.parse_iso_time("text")))) == cases


def test_calendar_fields_and_formatting_use_utc(spark):
    timestamps = [
        utc(2024, 1, 6),
        utc(2024, 1, 5, 23, 59, 59, 999_999),
        utc(2024, 3, 10, 2, 30, 0, 120_000),
        utc(1969, 12, 31, 23, 45, 0, 1),
    ]
    result_df = table(spark, "t timestamp", [(t,) for t in timestamps]).select(
        "t",
        times.utc_date("t"),
        times.utc_hour("t"),
        times.utc_minute("t"),
        times.is_weekend("t"),
        times.format_iso_time("t"),
        times.slot_start(times.slot_number("t")),
    )
    assert collect_rows(result_df) == [
        (
            t,
            t.date(),
            t.hour,
            t.minute,
            t.weekday() >= 5,
            t.isoformat(),
            t.replace(minute=t.minute // 30 * 30, second=0, microsecond=0),
        )
        for t in sorted(timestamps)
    ]


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-1001, -1000, -1, 0, 999, 1_743_881_712_876_600_999]
    result_df = table(spark, "n long", [(n,) for n in numbers]).select(
        "n", times.floor_div(col("n"), 1000)
    )
    assert collect_rows(result_df) == [(n, n // 1000) for n in numbers]
