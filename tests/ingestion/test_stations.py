import json
from datetime import date

from spokelake.ingestion.payloads import decode_payloads
from spokelake.ingestion.stations import (
    normalization_audit,
    normalize_stations,
    salvage_stations,
)
from tests.builders import (
    MISSING,
    at,
    body,
    payload,
    payloads,
    collect_rows,
    make_station_entry,
)


def decode(spark, *stations):
    return decode_payloads(payloads(spark, payload(1, body(stations=stations), at(-1))))


def get_normalized_values(spark, overrides, column):
    normalized_df = normalize_stations(
        decode(spark, *(make_station_entry(**fields) for fields in overrides))
    )
    return [value for _, value in collect_rows(normalized_df, "entry_no", column)]


def test_station_inherits_city_and_ingestion_time_from_payload(spark):
    normalized_df = normalize_stations(
        decode(spark, make_station_entry(), make_station_entry())
    )
    expected = ("s1", "Alton", at(-1), date(2023, 12, 31))
    assert (
        collect_rows(normalized_df, "station_id", "city", "ingestion_timestamp", "date")
        == [expected] * 2
    )


def test_capacity_uses_declared_value_or_falls_back_to_bikes_plus_docks(spark):
    cases = [
        (20, 20),
        ("20", 20),
        (" +20\t", 20),
        (20.0, 20),
        (0, 0),
        ("-3", -3),
        (True, 1),
    ]
    cases += [(invalid, 15) for invalid in ("n/a", "20.5", "", None, "9" * 30)]
    overrides = [{"extra": {"slots": declared}} for declared, _ in cases]
    assert get_normalized_values(spark, overrides, "slots") == [
        capacity for _, capacity in cases
    ]


def test_missing_empty_slots_default_to_zero_before_capacity_is_derived(spark):
    overrides = [{"empty_slots": None}, {"empty_slots": MISSING}]
    assert get_normalized_values(spark, overrides, "empty_slots") == [0, 0]
    assert get_normalized_values(spark, overrides, "slots") == [10, 10]


def test_trailing_z_is_stripped_only_after_plus_offset(spark):
    suffixes = {"+00:00Z": "+00:00", "Z": "Z", "-05:00Z": "-05:00Z", "+02:00": "+02:00"}
    overrides = [{"timestamp": f"09:00:00{suffix}"} for suffix in suffixes]
    assert get_normalized_values(spark, overrides, "timestamp") == [
        f"09:00:00{suffix}" for suffix in suffixes.values()
    ]


def test_extra_has_exactly_the_ten_declared_keys_in_order(spark):
    keys = "uid renting returning last_updated has_ebikes ebikes payment payment_terminal slots"
    null_extra = dict.fromkeys([*keys.split(), "rental_uris"])
    raw_extra = {
        "slots": 18.0,
        "returning": "1",
        "renting": True,
        "payment-terminal": 1,
        "zone": "A",
    }
    expected_extra = {
        "slots": 18,
        "returning": "1",
        "renting": 1,
        "payment_terminal": True,
    }

    missing, empty, populated = get_normalized_values(
        spark, [{}, {"extra": {}}, {"extra": raw_extra}], "extra"
    )
    assert missing is None
    assert empty == json.dumps(null_extra, separators=(",", ":"))
    assert populated == json.dumps(null_extra | expected_extra, separators=(",", ":"))


def test_salvage_recovers_valid_entries_from_rejected_payload(spark):
    decoded_df = decode(
        spark,
        make_station_entry(),
        "junk",
        make_station_entry(name=None, free_bikes=None),
    )
    assert normalize_stations(decoded_df).isEmpty()
    assert collect_rows(
        salvage_stations(decoded_df), "entry_no", "bad_field", "city", "empty_slots"
    ) == [
        (0, None, "Alton", 5),
        (1, "entry", "Alton", None),
        (2, "name", "Alton", None),
    ]


def test_audit_counts_each_default_and_repair(spark):
    decoded_df = decode(
        spark,
        make_station_entry(extra={"slots": 0}, timestamp="2024-01-01T00:00:00+00:00Z"),
        make_station_entry(
            extra={"slots": "n/a"}, timestamp="2024-01-01T00:00:00-05:00Z"
        ),
        make_station_entry(empty_slots=None),
    )
    assert collect_rows(normalization_audit(decoded_df).drop("date")) == [
        ("net", 3, 1, 2, 1, 1, 1)
    ]
