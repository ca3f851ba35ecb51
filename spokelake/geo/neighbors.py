"""Nearest-neighbor searches and bike count correlations between nearby stations.

Searches run on distinct coordinates, so co-located stations add no extra search cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    covar_pop,
    explode,
    flatten,
    floor,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from spokelake.activity.timeline import group_slots_by_day, slot_readings
from spokelake.functions.sphere import POSITION_COLUMNS
from spokelake.functions.times import SLOTS_PER_DAY, slot_start
from spokelake.geo.positions import get_latest_station_positions
from spokelake.operators.joins import disable_broadcast
from spokelake.operators.proximity import (
    find_nearest_within_radius,
    find_pairs_within_radius,
)
from spokelake.operators.reach import daily_totals_within
from spokelake.operators.rows import get_top_n_per_key, find_large_groups
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize


def nearest_stations(
    readings: DataFrame, count: int = 3, radius_m: float = 1000
) -> DataFrame:
    """Return each station's `count` nearest neighbors within `radius_m`, across all cities.

    Ties are broken by city, then station ID, in ascending order.
    """
    stations = materialize(get_latest_station_positions(readings))
    # Fetch one extra neighbor because each station also matches itself.
    limit = count + 1
    candidates = get_top_n_per_key(
        stations, POSITION_COLUMNS, STATION_KEY, limit, "place"
    ).drop("place")
    distinct_positions = stations.select(*POSITION_COLUMNS).distinct()
    neighbor_struct = struct("distance_m", "target.city", "target.station_id")
    neighbors_by_position = (
        find_nearest_within_radius(distinct_positions, candidates, limit, radius_m)
        .groupBy(*POSITION_COLUMNS)
        .agg(sort_array(collect_list(neighbor_struct)).alias("around"))
    )
    other_stations = F.filter(
        "around",
        lambda neighbor: (neighbor["city"] != col("city"))
        | (neighbor["station_id"] != col("station_id")),
    )
    return (
        stations.join(neighbors_by_position, list(POSITION_COLUMNS))
        .select(
            *STATION_KEY,
            posexplode(F.slice(other_stations, 1, count)).alias("index", "near"),
        )
        .select(
            *STATION_KEY,
            (col("index") + 1).cast("long").alias("place"),
            col("near.city").alias("neighbor_city"),
            col("near.station_id").alias("neighbor_id"),
            "near.distance_m",
        )
    )


def nearest_available_bike(readings: DataFrame, radius_m: float = 500) -> DataFrame:
    """Return the bike total and nearest station with bikes within `radius_m` of each empty station.

    The result has one row per station and half-hour slot in which that station was empty.
    """
    positions = materialize(get_latest_station_positions(readings))
    empty_slots = F.filter("slots", lambda reading: reading["free_bikes"] == 0)["slot"]
    readings_with_bikes = F.filter("slots", lambda reading: reading["free_bikes"] > 0)
    available_bikes = transform(
        readings_with_bikes, lambda reading: reading.dropFields("empty_slots")
    )
    station_days = materialize(
        group_slots_by_day(readings)
        .select(
            *STATION_KEY,
            "day",
            empty_slots.alias("empty"),
            available_bikes.alias("stock"),
        )
        .join(positions, list(STATION_KEY))
    )
    demand = materialize(
        station_days.filter(size("empty") > 0)
        .groupBy("day", *POSITION_COLUMNS)
        .agg(array_distinct(flatten(collect_set("empty"))).alias("slots"))
    )
    nearby_supply = daily_totals_within(
        demand, materialize(_aggregate_daily_supply(station_days)), radius_m
    )
    stockouts = station_days.select(
        *STATION_KEY, *POSITION_COLUMNS, explode("empty").alias("slot")
    )
    return stockouts.join(
        disable_broadcast(nearby_supply), ["slot", *POSITION_COLUMNS], "left"
    ).select(
        *STATION_KEY,
        slot_start(col("slot")).alias("slot_start"),
        coalesce("amount", lit(0)).alias("bikes_nearby"),
        col("nearest.label.city").alias("neighbor_city"),
        col("nearest.label.station_id").alias("neighbor_id"),
        "nearest.distance_m",
    )


def neighbor_correlations(
    readings: DataFrame, radius_m: float = 500, min_shared_slots: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of bike counts for each pair of nearby stations in a city.

    The correlation covers the half-hour slots in which both stations have a reading, and is null if
    either count is constant. Counts are shuffled as one array per station and day, with the day as
    part of the join key. Stations with fewer than `min_shared_slots` slots in total are filtered
    out before the join.
    """
    daily_series = materialize(_build_daily_series(readings))
    slot_counts = daily_series.groupBy(*STATION_KEY).agg(
        F.sum(size(array_compact("bikes"))).alias("slots")
    )
    positions = get_latest_station_positions(readings).join(
        slot_counts.filter(col("slots") >= min_shared_slots),
        list(STATION_KEY),
        "left_semi",
    )
    station_days = daily_series.join(materialize(positions), list(STATION_KEY))
    pair_columns = {
        "station_a": col("origin.station_id"),
        "station_b": col("target.station_id"),
    }
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    stddev_product = when(both_vary, stddev_pop("a") * stddev_pop("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_product)
    return (
        find_pairs_within_radius(
            station_days, station_days, radius_m, same=["city", "day"]
        )
        .withColumns(
            pair_columns | {"a": col("origin.bikes"), "b": col("target.bikes")}
        )
        .filter(col("station_a") < col("station_b"))
        .select("city", *pair_columns, "distance_m", inline(arrays_zip("a", "b")))
        .filter(col("a").isNotNull() & col("b").isNotNull())
        .groupBy("city", *pair_columns, "distance_m")
        .agg(F.count("*").alias("shared_slots"), correlation.alias("correlation"))
        .filter(col("shared_slots") >= min_shared_slots)
    )


def _aggregate_daily_supply(days: DataFrame) -> DataFrame:
    """Aggregate available bikes by position and day.

    Each half-hour slot with bikes holds the total count and, as an index into `labels`, the
    smallest station key among the stations that had a bike.
    """
    group_keys = ["day", *POSITION_COLUMNS]
    days = days.filter(size("stock") > 0).select(
        *group_keys, struct(*STATION_KEY).alias("label"), "stock"
    )
    colocated_keys = materialize(find_large_groups(days, group_keys, 1))

    def build_supply_series(
        df: DataFrame, get_owner_index: Callable[[Column], Column]
    ) -> DataFrame:
        def to_stock_entry(reading: Column) -> Column:
            return struct(
                reading["free_bikes"].alias("amount"),
                get_owner_index(reading).alias("owner"),
            )

        stock = transform("stock", to_stock_entry).alias("stock")
        return df.select(*group_keys, "labels", col("stock.slot").alias("slots"), stock)

    single_station_supply = days.join(
        colocated_keys, group_keys, "left_anti"
    ).withColumn("labels", array("label"))
    colocated_supply = (
        days.join(colocated_keys, group_keys, "left_semi")
        .select(*group_keys, "label", inline("stock"))
        .groupBy(*group_keys, "slot")
        .agg(F.sum("free_bikes").alias("free_bikes"), F.min("label").alias("label"))
        .groupBy(*group_keys)
        .agg(collect_list(struct("slot", "free_bikes", "label")).alias("stock"))
        .withColumn("labels", array_distinct("stock.label"))
    )
    return build_supply_series(single_station_supply, lambda _: lit(0)).unionByName(
        build_supply_series(
            colocated_supply,
            lambda reading: array_position("labels", reading["label"]).cast("int") - 1,
        )
    )


def _build_daily_series(readings: DataFrame) -> DataFrame:
    """Build an array of half-hourly bike counts per station and day, with nulls for missing slots."""
    map_entry = struct(pmod("slot", lit(SLOTS_PER_DAY)).cast("int"), "free_bikes")
    slots_of_day = sequence(lit(0), lit(SLOTS_PER_DAY - 1))
    return (
        slot_readings(readings)
        .groupBy(*STATION_KEY, floor(col("slot") / SLOTS_PER_DAY).alias("day"))
        .agg(map_from_entries(collect_list(map_entry)).alias("bikes"))
        .withColumn("bikes", transform(slots_of_day, lambda slot: col("bikes")[slot]))
    )
