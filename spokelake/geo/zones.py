"""Group stations into zones connected by short walking distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from spokelake.functions.sphere import (
    BOUND_MARGIN,
    POSITION_COLUMNS,
    bounding_box,
    grid_cell_within_distance,
    distance_m,
    distances_to_box,
)
from spokelake.geo.positions import get_latest_station_positions
from spokelake.operators.components import connected_components
from spokelake.operators.joins import salted_join
from spokelake.operators.proximity import (
    TARGETS_PER_SALT_BUCKET,
    find_pairs_within_radius,
)
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize


def walkable_zones(readings: DataFrame, walk_m: float = 400) -> DataFrame:
    """Assign each station to a zone: a connected component with edges of at most `walk_m` meters.

    A zone is identified by its minimum (city, station id). `links` counts the other stations
    within `walk_m` of the station.

    Stations in a grid cell with a diagonal under `walk_m` are always connected, so the graph uses
    these cells as nodes. This bounds the node degree regardless of station density.
    """
    stations = materialize(
        get_latest_station_positions(readings).withColumn(
            "node", grid_cell_within_distance(walk_m)
        )
    )
    positions = stations.groupBy(*POSITION_COLUMNS, "node").agg(
        count("*").alias("stations")
    )
    reachable = materialize(_count_reachable_stations(positions, walk_m))
    link_counts = reachable.groupBy(*POSITION_COLUMNS).agg(
        (F.sum("stations") - 1).alias("links")
    )

    members = stations.join(
        connected_components(reachable.select("node", "neighbor")), "node"
    )
    zones = members.groupBy("component").agg(
        F.min(struct(*STATION_KEY)).alias("least"), count("*").alias("zone_size")
    )
    return (
        members.join(zones, "component")
        .join(link_counts, list(POSITION_COLUMNS))
        .select(
            *STATION_KEY,
            col("least.city").alias("zone_city"),
            col("least.station_id").alias("zone_station_id"),
            "zone_size",
            "links",
        )
    )


def _count_reachable_stations(positions: DataFrame, walk_m: float) -> DataFrame:
    """Count the `stations` within `walk_m` of each position, per `neighbor` cell.

    The bounding box of a cell's stations is usually entirely inside or outside the radius. Exact
    distances are computed only for boxes that partially overlap it.
    """
    cells = positions.groupBy("node").agg(
        F.sum("stations").alias("stations"),
        F.min(struct(*POSITION_COLUMNS)).alias("member"),
        bounding_box().alias("box"),
    )
    candidates = find_pairs_within_radius(
        positions.drop("stations"),
        cells.select("*", "member.*").drop("member"),
        2 * walk_m,
    ).select("origin", "target", col("target.node").alias("neighbor"))

    min_distance, max_distance = distances_to_box(col("origin"), col("target.box"))
    is_contained = max_distance <= BOUND_MARGIN * walk_m
    overlaps = materialize(
        candidates.filter(BOUND_MARGIN * min_distance <= walk_m).select(
            "origin", "neighbor", "target.stations", is_contained.alias("whole")
        )
    )

    members = positions.select(
        col("node").alias("neighbor"), *POSITION_COLUMNS, "stations"
    )
    partial_overlaps = overlaps.filter("NOT whole").select("origin", "neighbor")
    partial_counts = (
        salted_join(partial_overlaps, members, ["neighbor"], TARGETS_PER_SALT_BUCKET)
        .filter(distance_m(col("origin"), struct(*POSITION_COLUMNS)) <= walk_m)
        .groupBy("origin", "neighbor")
        .agg(F.sum("stations").alias("stations"))
    )
    reachable = overlaps.filter("whole").drop("whole").unionByName(partial_counts)
    return reachable.select("origin.*", "neighbor", "stations")
