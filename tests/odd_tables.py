"""Small input tables covering edge cases such as boundary timestamps and malformed JSON.

All data is synthetic, and the corrupted text is intentional.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from spokelake.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    MISSING,
    make_arrow_table,
    body,
    changed,
    make_network_summary,
    payload,
    reading,
    make_station_entry,
    make_vehicle_entry,
)

# The Saturday evening before daylight saving time starts in Europe.
START = datetime(2025, 3, 29, 20, tzinfo=UTC)

# City center coordinates. Two straddle the antimeridian and one is at the North Pole.
CITY_COORDINATES = {
    "Köln/Süd": (50.9, 6.9),
    "köln/süd ": (50.901, 6.901),
    "": (-16.5, 179.999),
    "007": (-16.5, -179.999),
    "50%25 = L'Île": (89.996, 0.0),
}

POLL_INTERVALS = [timedelta(minutes=m) for m in (30, 30, 30, 30, 30, 15, 45, 120)] + [
    timedelta(microseconds=1),
    timedelta(minutes=45, microseconds=1),
    timedelta(hours=2, microseconds=1),
]

TIMESTAMP_STRINGS = [
    None,
    "",
    "2025",
    "1743300000",
    "2025-02-30T10:00:00Z",
    "2025-03-30T24:00:00",
    "2025-03-30T10:00:00-05:00Z",
    "2025-03-30T10:00:00Z\n",
    "2025-03-09 02:30:00",
    "2025-03-30T00:59:59.9999999Z",
    "2025-03-30T03:00:00+02:00",
    "1969-12-31T23:59:59.5-00:00",
    "0001-01-01T12:00:00Z",
    "9999-12-31T12:00:00Z",
    "2031-01-01T00:00:00-09:30",
]

EXTRA_FIELD_VALUES = [
    None,
    "",
    "{}",
    "[1]",
    '{"renting": 0, "returning": "0", "ebikes": "+2", "payment": [" Card ", "card", "", 5, null]}',
    '{"renting": "1", "returning": 1.0, "ebikes": -1, "payment": ["KEY"]} ',
    '{"renting": true, "returning": " 0", "ebikes": "?", "payment": "cash"}',
    '{"renting": 0, "payment": ["key"], "rental_uris": {"web": "x"}',
    '{"renting": 0, "payment": ["coin"]}{"returning": 0}',
]

STATION_OVERRIDES = [
    {"free_bikes": "+7"},
    {"free_bikes": 3.0, "empty_slots": None},
    {"free_bikes": True, "latitude": "50.0003", "longitude": 8},
    {"empty_slots": MISSING, "extra": {}},
    {"timestamp": "2025-03-30T01:00:00+00:00Z", "Free_Bikes": "many"},
    {
        "extra": {
            "slots": " 20 ",
            "renting": True,
            "payment-terminal": "0",
            "unknown": 1,
        }
    },
    {"extra": {"slots": "20.5", "payment-terminal": None, "payment_terminal": True}},
    {"extra": {"slots": 0, "payment": [], "rental_uris": {"web": "ü", "app": None}}},
    {"extra": {"slots": 18.0, "renting": "1", "has_ebikes": 1, "uid": "9"}},
]

MALFORMED_STATIONS = [
    None,
    [],
    make_station_entry(id=7, name=MISSING),
    make_station_entry(free_bikes=1.5),
    make_station_entry(latitude=True),
    make_station_entry(empty_slots="n/a"),
    make_station_entry(extra=[]),
    make_station_entry(extra={"uid": 9}),
    make_station_entry(extra={"payment": ["key", None]}),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate all input tables and write them to a data directory."""
    rng = Random(seed)
    history = _generate_history_rows(rng)
    tables = {
        "station_readings": history,
        "bucket_readings": _generate_bucket_rows(rng, history),
        "resent_readings": _generate_redelivered_rows(rng, history),
        "feed_payloads": _generate_payloads(rng),
        "feed_replies": _generate_replies(rng),
        "flat_records": _generate_flat_records(),
        "network_catalogs": _generate_catalogs(),
        "network_lists": [
            {"list_id": list_id, "network_ids": setting}
            for list_id, setting in enumerate(
                [" n0,\tn1 ,, ", None, "", "n1,N3,n2,unheard-of"]
            )
        ],
        "service_cities": [
            {
                "city": "Köln/Süd",
                "country": "DE",
                "time_zone": "Europe/Berlin",
                "is_major": True,
            },
            {
                "city": "007",
                "country": "all",
                "time_zone": "Asia/Kathmandu",
                "is_major": False,
            },
            {"city": "", "country": "DE", "time_zone": "UTC", "is_major": True},
            {
                "city": "Unvisited",
                "country": "DE",
                "time_zone": "UTC",
                "is_major": True,
            },
        ],
        "fill_profiles": [
            {
                "city": city,
                "instant": START + rng.choice(POLL_INTERVALS),
                "factor": factor,
            }
            for city in ("Köln/Süd", "", "Unvisited")
            for factor in (None, -0.2, 0.0, 0.35, 0.7, 1.4)
        ],
    }
    write_tables(data_dir, tables)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def _generate_history_rows(rng: Random) -> list[dict]:
    rows = []
    for city, (latitude, longitude) in CITY_COORDINATES.items():
        locations = [
            (latitude + rng.uniform(-0.004, 0.004), longitude) for _ in range(3)
        ]
        stations = dict(
            zip(["1", "10", "é", "😀", "ｚ"], [*locations, locations[0], (0.0, 0.0)])
        )
        polled_at = START
        for poll in range(60):
            for station_id, location in stations.items():
                if rng.random() < 0.92 and not (station_id == "10" and 4 < poll < 45):
                    rows += _generate_station_readings(
                        rng, station_id, location, city, polled_at
                    )
            polled_at += POLL_INTERVALS[0] if poll < 9 else rng.choice(POLL_INTERVALS)
    rows.append(
        reading("1", when=START + timedelta(days=17), city="007", latitude=None)
    )
    rng.shuffle(rows)
    return rows


def _generate_station_readings(
    rng: Random, station_id: str, location: tuple, city: str, polled_at: datetime
) -> list[dict]:
    counts = (2, 2) if station_id == "é" else rng.choices([0, 0, 1, 2, 3], k=2)
    row = reading(
        station_id,
        *counts,
        polled_at,
        city=city,
        latitude=location[0],
        longitude=location[1],
        slots=4,
    )
    row["extra"] = rng.choice(EXTRA_FIELD_VALUES)
    edge_values = {
        "free_bikes": [None, -1, 255],
        "empty_slots": [None, -2],
        "slots": [None, 0, -1],
        "name": ["", "Line\nbreak"],
        "latitude": [None, 91.0],
        "timestamp": TIMESTAMP_STRINGS,
    }
    edge_case_row = row | {
        k: rng.choice(v) for k, v in edge_values.items() if rng.random() < 0.3
    }
    return rng.choice([[row]] * 6 + [[edge_case_row], [row, row], [row, edge_case_row]])


def _generate_bucket_rows(rng: Random, history: list[dict]) -> list[dict]:
    def with_epoch_nanos(row: dict) -> dict:
        since_epoch = row["ingestion_timestamp"] - datetime.fromtimestamp(0, UTC)
        nanos = since_epoch // timedelta(microseconds=1) * 1000
        offset = rng.choice([0, 0, 999, 499_999_999, 500_000_000])
        return row | {"ingestion_timestamp": nanos + offset}

    return [with_epoch_nanos(row) for row in rng.choices(history, k=300)]


def _generate_redelivered_rows(rng: Random, history: list[dict]) -> list[dict]:
    new_rows = [reading("new", when=START - timedelta(days=3), city="")] * 2
    redelivered_rows = [row | {"free_bikes": 9} for row in rng.choices(history, k=60)]
    return [
        row | {"delivery_id": rng.randint(1, 3)} for row in redelivered_rows + new_rows
    ]


def _generate_payloads(rng: Random) -> list[dict]:
    def make_body(**overrides) -> str:
        stations = [
            make_station_entry(id=rng.choice("abc"), **station_overrides)
            for station_overrides in rng.sample(STATION_OVERRIDES, rng.randint(0, 3))
        ]
        vehicles = [
            make_vehicle_entry(
                id=rng.choice("vw"),
                latitude=rng.choice([50.0, 50.0005, 50.002, 95]),
                kind=rng.choice([None, MISSING, "ebike"]),
                extra=rng.choice([None, {"lock": {"ok": True}, "battery": 80}]),
            )
            for _ in range(rng.randint(0, 3))
        ]
        content = {
            "stations": stations,
            "vehicles": vehicles or rng.choice([None, [], MISSING]),
        }
        return body(city=rng.choice(["Köln/Süd", ""]), **content | overrides)

    bodies = [make_body() for _ in range(70)]
    bodies += [
        make_body(stations=[make_station_entry(), entry])
        for entry in MALFORMED_STATIONS
    ]
    bodies += [
        make_body(vehicles=[make_vehicle_entry(id=MISSING)]),
        make_body(vehicles={}),
        make_body(stations={}),
    ]
    bodies += [
        make_body(company=None),
        make_body(company=["A", "B"]),
        make_body(ebikes="maybe"),
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        "{}",
        make_body()[:-9],
        make_body() + "x",
        '{"a": 1, "a": 1}',
    ]
    rng.shuffle(bodies)
    return [
        payload(
            payload_id,
            body_text,
            when=START + timedelta(minutes=30 * rng.randint(0, 12)),
            network=f"n{rng.randint(0, 3)}",
            error="timeout" if rng.random() < 0.05 else None,
        )
        for payload_id, body_text in enumerate(bodies)
    ]


def _generate_replies(rng: Random) -> list[dict]:
    outcomes = [("timeout", None), ("connection_error", None), ("redirect_loop", 302)]
    outcomes += [
        ("timeout", 200),
        ("response", 200),
        ("response", 400),
        ("response", None),
    ]
    return [
        {
            "request_id": request_id,
            "attempt": attempt,
            "network_id": f"n{attempt}",
            "replied_at": START + timedelta(seconds=attempt),
            "body": rng.choice([None, "anything"]),
        }
        | dict(zip(("outcome", "http_status"), rng.choice(outcomes)))
        for request_id in range(40)
        for attempt in rng.sample([1, 2, 3, 4], rng.randint(1, 4))
    ]


def _generate_flat_records() -> list[dict]:
    record = reading(ingestion_timestamp="2025-03-30T01:00:00+02:00", date="ignored")
    overrides = [
        {},
        {"id": "other", "slots": "12", "extra": {"any": [1]}},
        {"id": None},
        {"station_id": MISSING, "id": "only"},
        {"name": 5, "city": None},
        {"latitude": "north"},
        {"empty_slots": MISSING},
        {"slots": 1.5},
        {"ingestion_timestamp": "yesterday", "city": None},
        {"ingestion_timestamp": 5},
        {"city": MISSING},
        {"extra": "{}"},
    ]
    lines = [json.dumps(changed(record, override)) for override in overrides]
    lines += [
        None,
        "",
        "[]",
        "null",
        lines[0],
        lines[0][:-1],
        lines[0][:-1] + ', "name": "x"}',
    ]
    return [
        {"record_id": record_id, "line": line} for record_id, line in enumerate(lines)
    ]


def _generate_catalogs() -> list[dict]:
    network_lists = [
        [
            make_network_summary(id="n0"),
            make_network_summary(id="n0", name="town wheels", ebikes=1),
        ],
        [
            make_network_summary(id="idle", company=[], gbfs_href="/gbfs"),
            make_network_summary(id="n1"),
        ],
        [make_network_summary(id="spoilt"), make_network_summary(location=None)],
        [make_network_summary(id="spoilt"), None],
        [],
        None,
    ]
    bodies = [json.dumps({"networks": networks}) for networks in network_lists] + [
        None,
        '{"networks',
    ]
    return [
        {
            "catalog_id": catalog_id,
            "fetched_at": START - timedelta(days=catalog_id % 2),
            "body": body_text,
        }
        for catalog_id, body_text in enumerate([*bodies, bodies[1]])
    ]
