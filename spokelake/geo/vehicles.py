"""Movement and parking of free-floating vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from spokelake.functions.sphere import (
    POSITION_COLUMNS,
    grid_cell_within_distance,
    distance_m,
    has_valid_position,
)
from spokelake.functions.times import utc_date
from spokelake.ingestion.payloads import deduplicate_fetches
from spokelake.operators.joins import disable_broadcast
from spokelake.operators.reach import sum_within_radius
from spokelake.operators.rows import get_max_per_key
from spokelake.operators.sequences import with_next_row
from spokelake.scratch import materialize


def vehicle_moves(vehicles: DataFrame, min_move_m: float = 100) -> DataFrame:
    """Infer trips from consecutive sightings of a vehicle more than `min_move_m` apart.

    Shorter moves are treated as GPS drift of a parked vehicle.
    """
    vehicle_key = ["network_id", "vehicle_id"]
    sightings = get_max_per_key(
        vehicles.filter(has_valid_position()),
        [*vehicle_key, "fetched_at"],
        ["payload_id", "entry_no", *POSITION_COLUMNS, "kind"],
    )
    return (
        with_next_row(sightings, vehicle_key, "fetched_at", [*POSITION_COLUMNS, "kind"])
        .filter(col("next").isNotNull())
        .select(
            *vehicle_key,
            col("fetched_at").alias("left_at"),
            col("next.fetched_at").alias("arrived_at"),
            *(col(axis).alias(f"from_{axis}") for axis in POSITION_COLUMNS),
            *(col("next")[axis].alias(f"to_{axis}") for axis in POSITION_COLUMNS),
            distance_m(struct(*POSITION_COLUMNS), col("next")).alias("distance_m"),
            "next.kind",
        )
        .filter(col("distance_m") > min_move_m)
    )


def stray_vehicles(networks: DataFrame, radius_m: float = 100) -> DataFrame:
    """Count all vehicles, and those seen with no station within `radius_m`, per network and day.

    `networks` holds typed payloads. Each vehicle is compared with the stations in the same payload.
    Fetches are deduplicated, keeping the latest copy.
    """
    fetches = deduplicate_fetches(
        networks, stations=POSITION_COLUMNS, vehicles=["id", *POSITION_COLUMNS]
    )
    vehicle_fetches = fetches.filter(array_size("vehicles") > 0)
    sightings = vehicle_fetches.select("*", inline("vehicles")).filter(
        has_valid_position()
    )
    stations = vehicle_fetches.select("payload_id", inline("stations")).filter(
        has_valid_position()
    )

    location_key = ["payload_id", *POSITION_COLUMNS]
    stations = materialize(stations.distinct()).withColumns(
        {"amount": lit(1), "label": lit("dock")}
    )
    # Most sightings share a grid cell with a station, so they need no distance calculation.
    station_cells = stations.select(
        "payload_id", grid_cell_within_distance(radius_m).alias("cell")
    ).distinct()
    stray_candidates = materialize(
        sightings.select(
            *location_key, grid_cell_within_distance(radius_m).alias("cell")
        )
        .distinct()
        .join(station_cells, ["payload_id", "cell"], "left_anti")
        .drop("cell")
    )
    near_station = sum_within_radius(
        stray_candidates, stations, radius_m, same=["payload_id"]
    )
    stray_locations = stray_candidates.join(
        near_station, location_key, "left_anti"
    ).withColumn("is_stray", lit(True))
    stray_id = when(col("is_stray"), col("id"))
    return (
        sightings.join(disable_broadcast(stray_locations), location_key, "left")
        .groupBy("network_id", utc_date("fetched_at").alias("date"))
        .agg(
            count("*").alias("sightings"),
            count(stray_id).alias("stray_sightings"),
            count_distinct("id").alias("vehicles"),
            count_distinct(stray_id).alias("stray_vehicles"),
        )
    )
