"""Geospatial helpers: coordinate validation, distances and a 3D grid index."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
POSITION_COLUMNS = ("latitude", "longitude")

# Safety factor for rounding and the Earth's curvature when a bound replaces an exact distance.
BOUND_MARGIN = 0.999


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether coordinates are in range and not (0, 0), which indicates no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ~((latitude == 0) & (longitude == 0))


def has_valid_position() -> Column:
    """Apply `is_valid_position` to the `latitude` and `longitude` columns."""
    return is_valid_position(col("latitude"), col("longitude"))


def distance_m(origin: Column, target: Column) -> Column:
    """Return the haversine distance in metres between two structs with `latitude` and `longitude`."""
    sin_half_dlat = sin(radians(target["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(target["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(target["latitude"])
    )
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_m(point: Column | None = None) -> list[Column]:
    """Convert `point`, or the row's position by default, to Earth-centred x, y and z in metres.

    Nearby points are close on all three axes, even at the poles and across the antimeridian.
    """
    latitude, longitude = (
        radians(axis if point is None else point[axis]) for axis in POSITION_COLUMNS
    )
    return [
        EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    ]


def bounding_box() -> Column:
    """Aggregate positions into a Cartesian bounding box with `low` and `high` corners."""
    corner_aggs = {"low": F.min, "high": F.max}
    return struct(
        *(
            array(*map(agg, to_cartesian_m())).alias(name)
            for name, agg in corner_aggs.items()
        )
    )


def distances_to_box(point: Column, box: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance in metres from a point to a bounding box."""
    axis_offsets = [
        (box["low"][i] - coord, coord - box["high"][i])
        for i, coord in enumerate(to_cartesian_m(point))
    ]
    min_distance = sqrt(
        sum(greatest(*offsets, lit(0.0)) ** 2 for offsets in axis_offsets)
    )
    return min_distance, sqrt(sum(least(*offsets) ** 2 for offsets in axis_offsets))


def grid_cell_within_distance(max_distance_m: float) -> Column:
    """Return a `grid_cell` sized so that any two positions in it are within `max_distance_m`."""
    return grid_cell(BOUND_MARGIN * max_distance_m / math.sqrt(3))


def grid_cell(side_m: float | Column) -> Column:
    """Return the (x, y, z) index of the cubic grid cell that contains the row's position."""
    return struct(
        *(
            floor(coord / side_m).alias(axis)
            for axis, coord in zip("xyz", to_cartesian_m())
        )
    )
