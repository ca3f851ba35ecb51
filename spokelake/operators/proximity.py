"""Distance joins implemented as equi-joins on grid cells.

Inputs must have valid `latitude` and `longitude` columns. Each input is read more than once, so
callers should materialize expensive inputs first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode,
    struct,
)

from spokelake.functions.sphere import (
    POSITION_COLUMNS,
    to_cartesian_m,
    distance_m,
    grid_cell,
)
from spokelake.operators.joins import salted_join
from spokelake.operators.rows import get_top_n_per_key
from spokelake.scratch import materialize

# A cell with more targets than this is skewed, and is split into salt buckets of about this size.
TARGETS_PER_SALT_BUCKET = 256

_RADIUS_GROWTH_FACTOR = 4
_MAX_SEARCH_STEPS = 8


def find_pairs_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    same: Sequence[str] = (),
    targets_per_slice: int = TARGETS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join each origin to every target within `radius_m` that matches on the `same` columns.

    The result has the `same` columns, `origin` and `target` structs of the remaining columns, and
    `distance_m`. Each origin is compared only with targets in the eight cells that cover its
    radius, and skewed cells are salted across tasks.
    """
    cell_size_m = _cell_size_m(radius_m)
    target_cells = targets.select(
        *same,
        _non_key_struct(targets, same, "target"),
        grid_cell(cell_size_m).alias("cell"),
    )
    origin_cells = origins.select(
        *same,
        _non_key_struct(origins, same, "origin"),
        _min_search_cell(cell_size_m).alias("low"),
    ).select(*same, "origin", explode(_search_cell_block(col("low"))).alias("cell"))
    return (
        salted_join(origin_cells, target_cells, [*same, "cell"], targets_per_slice)
        .withColumn("distance_m", distance_m(col("origin"), col("target")))
        .filter(col("distance_m") <= radius_m)
        .select(*same, "origin", "target", "distance_m")
    )


def target_grid_cell(radius_m: float) -> Column:
    """Return the grid cell that `find_pairs_within_radius` assigns to a target."""
    return grid_cell(_cell_size_m(radius_m))


def explode_search_cells(origins: DataFrame, radius_m: float) -> DataFrame:
    """Explode each origin into one row per `cell` that `find_pairs_within_radius` searches."""
    with_min_cell = origins.withColumn("_low", _min_search_cell(_cell_size_m(radius_m)))
    return with_min_cell.withColumn(
        "cell", explode(_search_cell_block(col("_low")))
    ).drop("_low")


def find_nearest_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: float,
    targets_per_slice: int = TARGETS_PER_SALT_BUCKET,
) -> DataFrame:
    """Find the `k` nearest targets within `radius_m` of each origin. Origins must be distinct positions.

    The result has the origin's position, the `target` struct and `distance_m`. Ties are broken by
    the target's columns in ascending order. When targets are dense, the radius starts small and
    expands only for origins with fewer than `k` neighbours, so candidate pairs grow linearly with
    the input.
    """
    *smaller_radii, max_radius = choose_search_radii(
        targets, radius_m, targets_per_slice
    )
    resolved_dfs = []
    for radius in smaller_radii:
        neighbors = _find_k_nearest(origins, targets, k, radius, targets_per_slice)
        with_counts = neighbors.withColumn(
            "found", count("*").over(Window.partitionBy(*POSITION_COLUMNS))
        )
        resolved_dfs.append(
            materialize(with_counts.filter(col("found") == k).drop("found"))
        )
        origins = materialize(
            origins.join(resolved_dfs[-1], list(POSITION_COLUMNS), "left_anti")
        )
    remaining_neighbors = _find_k_nearest(
        origins, targets, k, max_radius, targets_per_slice
    )
    return reduce(DataFrame.unionByName, resolved_dfs, remaining_neighbors)


def choose_search_radii(
    targets: DataFrame,
    radius_m: float,
    targets_per_slice: int = TARGETS_PER_SALT_BUCKET,
) -> list[float]:
    """Return ascending radii, from the largest whose grid has no skewed cell up to `radius_m`."""
    radii = [
        radius_m / _RADIUS_GROWTH_FACTOR**step for step in range(_MAX_SEARCH_STEPS)
    ]
    cell_sizes = array(*(lit(_cell_size_m(radius)) for radius in radii))
    last_skewed_step = (
        targets.select(*POSITION_COLUMNS, posexplode(cell_sizes).alias("step", "side"))
        .groupBy("step", grid_cell(col("side")))
        .count()
        .filter(col("count") > targets_per_slice)
        .agg(coalesce(F.max("step"), lit(-1)))
        .first()[0]
    )
    return sorted(radii[: last_skewed_step + 2])


def _find_k_nearest(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: float,
    targets_per_slice: int,
) -> DataFrame:
    pairs = find_pairs_within_radius(
        origins, targets, radius_m, targets_per_slice=targets_per_slice
    )
    flattened = pairs.select(
        "origin.latitude", "origin.longitude", "target", "distance_m"
    )
    return get_top_n_per_key(
        flattened, POSITION_COLUMNS, ["distance_m", "target"], k, "place"
    ).drop("place")


def _cell_size_m(radius_m: float) -> float:
    """Return a size just over the search diameter, so a search spans at most two cells per axis."""
    return 2 * radius_m + 0.001


def _min_search_cell(cell_size_m: float) -> Column:
    return array(*(floor(coord / cell_size_m - 0.5) for coord in to_cartesian_m()))


def _search_cell_block(min_cell: Column) -> Column:
    axis_indices = [
        [(min_cell[i] + offset).alias(axis) for offset in (0, 1)]
        for i, axis in enumerate("xyz")
    ]
    return array(*(struct(*cell) for cell in product(*axis_indices)))


def _non_key_struct(df: DataFrame, same: Sequence[str], name: str) -> Column:
    return struct(*(column for column in df.columns if column not in same)).alias(name)
