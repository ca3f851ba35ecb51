"""Radius sums and nearest-neighbor search without enumerating every origin-target pair.

Targets are pre-aggregated into grid cells. A cell's bounding box is usually either fully inside an
origin's radius, so its total is added directly, or fully outside it. A cell is expanded only if it
crosses the radius or may contain the nearest target: into child cells if dense, else into targets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from spokelake.functions.sphere import (
    BOUND_MARGIN,
    POSITION_COLUMNS,
    bounding_box,
    distance_m,
    distances_to_box,
    grid_cell,
)
from spokelake.operators.proximity import (
    target_grid_cell,
    find_pairs_within_radius,
    explode_search_cells,
)
from spokelake.scratch import materialize

# A cell with more targets than this is dense. Each grid level divides the cell side length by four.
_TARGETS_PER_CELL = 16
_GRID_LEVELS = 10

# Skip collecting target time series for origins with more targets than this in their search cells.
_MAX_COLLECTED_TARGETS = 1024


def sum_within_radius(
    origins: DataFrame, targets: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return the total `amount` and `nearest` target for each origin with targets in `radius_m`.

    Origins have only the `same` join keys and a position. Targets also have an `amount` and a
    `label`. Positions must be unique per join key in both inputs. `nearest` is the minimum struct
    of `distance_m` and `label`.
    """
    nearest = when(col("distance_m").isNotNull(), struct("distance_m", "label"))
    return (
        find_amounts_within_radius(origins, targets, radius_m, same)
        .groupBy(*same, *(col("origin")[axis].alias(axis) for axis in POSITION_COLUMNS))
        .agg(F.sum("amount").alias("amount"), F.min(nearest).alias("nearest"))
    )


def daily_totals_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    max_listed: int = _MAX_COLLECTED_TARGETS,
) -> DataFrame:
    """Compute `sum_within_radius` per `slot` for fixed positions whose amounts change over time.

    Both inputs are materialized and have one row per position and `day`, with an array of `slots`.
    For each slot, a target's `stock` has an `amount` and an `owner`, an index into its `labels`.

    Positions are joined once per day. Only origins in dense areas, which would produce too many
    pairs, are searched per slot. `max_listed` is the density threshold and does not affect results.
    """
    position_key = ["day", *POSITION_COLUMNS]
    cell_key = ["day", "cell"]
    targets_with_cell = targets.withColumn("cell", target_grid_cell(radius_m))
    dense_origins = materialize(
        explode_search_cells(origins.select(*position_key), radius_m)
        .join(targets_with_cell.groupBy(*cell_key).count(), cell_key)
        .groupBy(*position_key)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > max_listed)
        .select(*position_key)
    )
    if dense_origins.isEmpty():
        return _sum_collected_targets(origins, targets, radius_m)
    origin_slots = origins.join(dense_origins, position_key, "left_semi").select(
        explode("slots").alias("slot"), *POSITION_COLUMNS
    )
    target_slots = materialize(
        targets_with_cell.join(
            explode_search_cells(dense_origins, radius_m), cell_key, "left_semi"
        )
        .select(
            *POSITION_COLUMNS,
            "labels",
            inline(arrays_zip("slots", "stock")).alias("slot", "held"),
        )
        .select(
            "slot",
            *POSITION_COLUMNS,
            "held.amount",
            get("labels", "held.owner").alias("label"),
        )
    )
    sparse_totals = _sum_collected_targets(
        origins.join(dense_origins, position_key, "left_anti"), targets, radius_m
    )
    return sparse_totals.unionByName(
        sum_within_radius(origin_slots, target_slots, radius_m, same=["slot"])
    )


def find_amounts_within_radius(
    origins: DataFrame, targets: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return, per `origin`, a row for each fully contained cell and each individual target match."""
    side_m = radius_m / 2
    targets = targets.withColumn("finest", grid_cell(side_m / 4**_GRID_LEVELS))

    def cell_at_level(level: int) -> Column:
        finest = col("finest")
        shift_bits = 2 * (_GRID_LEVELS - level)
        return struct(
            *(shiftright(finest[axis], shift_bits).alias(axis) for axis in "xyz")
        )

    def aggregate_cells(level: int) -> DataFrame:
        grouped = targets.groupBy(
            *same,
            cell_at_level(level - 1).alias("parent"),
            cell_at_level(level).alias("cell"),
        )
        cell_totals = grouped.agg(
            F.sum("amount").alias("amount"),
            count("*").alias("targets"),
            F.min(struct(*POSITION_COLUMNS)).alias("member"),
            bounding_box().alias("box"),
        )
        return cell_totals.select("*", "member.*").drop("member")

    search_radius_m = radius_m + math.sqrt(3) * side_m / BOUND_MARGIN
    candidates = find_pairs_within_radius(
        origins, materialize(aggregate_cells(0)), search_radius_m, same
    )
    candidates = candidates.withColumn("counted", lit(False))
    results = []
    for level in range(_GRID_LEVELS + 1):
        classified = materialize(_classify_cells(candidates, radius_m, same))
        is_dense = (col("targets") > _TARGETS_PER_CELL) & lit(level < _GRID_LEVELS)
        cells_to_expand = classified.filter("opens").select(
            *same, "origin", "cell", "counted", "targets"
        )
        target_matches = (
            cells_to_expand.filter(~is_dense)
            .join(targets.withColumn("cell", cell_at_level(level)), [*same, "cell"])
            .withColumn(
                "distance_m", distance_m(col("origin"), struct(*POSITION_COLUMNS))
            )
            .filter(col("distance_m") <= radius_m)
            .withColumn("amount", when(~col("counted"), col("amount")))
        )
        results.append(
            target_matches.select(*same, "origin", "amount", "distance_m", "label")
        )
        results.append(classified.filter("counts").select(*same, "origin", "amount"))
        dense_cells = (
            cells_to_expand.filter(is_dense)
            .drop("targets")
            .withColumnRenamed("cell", "parent")
        )
        if dense_cells.isEmpty():
            break
        child_cells = aggregate_cells(level + 1).select(
            *same, "parent", struct("*").alias("target")
        )
        candidates = dense_cells.join(child_cells, [*same, "parent"])
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def _sum_collected_targets(
    origins: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Collect each origin's targets into an array and aggregate their time series per slot."""
    stock = col("target.stock")
    target_slots = col("target.slots")
    aligned_stock = transform(
        "origin.slots",
        lambda slot: get(stock, array_position(target_slots, slot).cast("int") - 1),
    )
    neighbor_struct = struct("distance_m", "target.labels", aligned_stock.alias("held"))

    def aggregate_slot(slot: Column, index: Column) -> Column:
        def to_labeled_distance(neighbor: Column) -> Column:
            label = neighbor["labels"][neighbor["held"][index]["owner"]]
            return struct(
                neighbor["distance_m"].alias("distance_m"), label.alias("label")
            )

        def add_amount(acc: Column, neighbor: Column) -> Column:
            return acc + neighbor["held"][index]["amount"]

        stocked_neighbors = F.filter(
            "around", lambda neighbor: neighbor["held"][index].isNotNull()
        )
        return struct(
            slot.alias("slot"),
            aggregate(stocked_neighbors, lit(0).cast("long"), add_amount).alias(
                "amount"
            ),
            array_min(transform(stocked_neighbors, to_labeled_distance)).alias(
                "nearest"
            ),
        )

    return (
        find_pairs_within_radius(origins, targets, radius_m, same=["day"])
        .select("origin.*", explode(array(neighbor_struct)).alias("near"))
        .groupBy(*POSITION_COLUMNS, "slots")
        .agg(collect_list("near").alias("around"))
        .select(*POSITION_COLUMNS, inline(transform("slots", aggregate_slot)))
        .filter(col("nearest").isNotNull())
    )


def _classify_cells(
    candidates: DataFrame, radius_m: float, same: Sequence[str]
) -> DataFrame:
    """Return each origin's cells to sum at this level (`counts`) or to expand (`opens`)."""
    origin, target = col("origin"), col("target")
    min_distance, max_distance = distances_to_box(origin, target["box"])
    nearest_upper_bound = F.min(distance_m(origin, target)).over(
        Window.partitionBy(*same, "origin")
    )
    return (
        candidates.withColumn("at_least", BOUND_MARGIN * min_distance - 1e-6)
        .filter(col("at_least") <= radius_m)
        .withColumn(
            "counts", (max_distance <= BOUND_MARGIN * radius_m) & ~col("counted")
        )
        .withColumn("counted", col("counted") | col("counts"))
        .withColumn("opens", ~col("counted") | (col("at_least") <= nearest_upper_bound))
        .filter("counts OR opens")
        .select(
            *same,
            *("origin", "target.cell", "target.amount", "target.targets"),
            *("counts", "counted", "opens"),
        )
    )
