"""Test data builders. All networks, stations and documents here are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokelake.schemas import PAYLOADS_SCHEMA, RAW_READINGS_SCHEMA

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)

# Sentinel value that omits a field from the JSON object.
MISSING = object()


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from Monday, 1 January 2024, 00:00 UTC."""
    return MONDAY + timedelta(minutes=minutes, **timedelta_kwargs)


def reading(station="a", bikes=5, docks=5, when=MONDAY, **overrides) -> dict:
    return {
        "station_id": station,
        "name": f"Station {station}",
        "latitude": 50.0,
        "longitude": 8.0,
        "free_bikes": bikes,
        "empty_slots": docks,
        "slots": None,
        "extra": None,
        "timestamp": when.isoformat(),
        "ingestion_timestamp": when,
        "city": "Alton",
        "date": when.date(),
    } | overrides


def make_station_entry(**overrides) -> dict:
    entry = {
        "id": "s1",
        "name": "Old Mill",
        "latitude": 50.0,
        "longitude": 8.0,
        "timestamp": "2024-01-01T00:00:00Z",
        "free_bikes": 10,
        "empty_slots": 5,
    }
    return changed(entry, overrides)


def make_vehicle_entry(**overrides) -> dict:
    entry = {
        "id": "v1",
        "latitude": 50.0,
        "longitude": 8.0,
        "timestamp": "2024-01-01T00:00:00Z",
    }
    return changed(entry, overrides)


def make_network_summary(city="Alton", **overrides) -> dict:
    summary = {
        "id": "net",
        "name": "Town Wheels",
        "href": "/networks/net",
        "company": "Wheels Ltd",
        "location": {"city": city, "country": "XX", "latitude": 50.0, "longitude": 8.0},
    }
    return changed(summary, overrides)


def body(**overrides) -> str:
    """Build a JSON payload body with one valid station, applying `overrides` to the network."""
    return json.dumps(
        {
            "network": make_network_summary(
                **{"stations": [make_station_entry()]} | overrides
            )
        }
    )


def payload(
    payload_id: int, body_text: str | None, when=MONDAY, network="net", error=None
) -> dict:
    return dict(
        zip(PAYLOADS_SCHEMA.names, (payload_id, network, when, body_text, error))
    )


def changed(defaults: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not MISSING
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), RAW_READINGS_SCHEMA)


def payloads(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), PAYLOADS_SCHEMA)


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_legacy_file(root: Path, rows: list[dict]) -> None:
    """Write in the legacy loader's format: inferred types, nanosecond timestamps, string dates."""
    pandas_df = pd.DataFrame(rows).astype({"date": str})
    pandas_df["ingestion_timestamp"] += pd.Timedelta(999, "ns")
    partition_dir = root / f"date={rows[0]['date']}" / f"city={rows[0]['city']}"
    partition_dir.mkdir(parents=True)
    pandas_df.to_parquet(partition_dir / "stations.parquet", index=False)


def list_data_files(root: Path) -> set[Path]:
    """Return the relative paths of all Parquet files under `root`."""
    return {path.relative_to(root) for path in root.rglob("*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
