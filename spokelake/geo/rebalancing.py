"""Greedy planning of van moves that bring stations towards half full.

Co-located stations that all have a surplus, or all have a deficit, form a *queue*. They are
equidistant from every other station, so they are processed in station id order. Routes therefore
connect queues rather than stations, and co-located stations add no extra routes.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict, deque
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from spokelake.activity.timeline import get_latest_counts
from spokelake.functions.sphere import POSITION_COLUMNS
from spokelake.geo.positions import get_latest_station_positions
from spokelake.operators.components import connected_components
from spokelake.operators.proximity import find_pairs_within_radius, choose_search_radii
from spokelake.operators.ranking import with_running_count
from spokelake.operators.rows import find_large_groups
from spokelake.schemas import STATION_KEY
from spokelake.scratch import drop_materialized, materialize, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum combined number of stations and routes processed by a single task.
MAX_ROWS_PER_TASK = 500_000

_MOVES_SCHEMA = (
    "city string, from_station string, to_station string, bikes long, distance_m long"
)

# The range join between two queues uses buckets of 2^6 bikes.
_DISTANCE_BUCKET_BITS = 6


def rebalancing_plan(
    readings: DataFrame,
    radius_m: float = 1000,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Plan moves from stations above half full to nearby ones below half full in the same city.

    Pairs are allocated greedily, ordered by distance in whole metres and then by station ids. Each
    move is the smaller of the origin's remaining surplus and the destination's remaining deficit.

    In dense areas, short routes are allocated before longer ones are generated, by which point most
    stations are balanced. The result is the same as processing every pair sequentially.
    """
    stations = materialize(_find_unbalanced_stations(readings))
    *inner_radii, _ = choose_search_radii(
        stations.select(*POSITION_COLUMNS).distinct(), radius_m
    )
    plans = []
    for radius in sorted({int(radius) for radius in inner_radii} - {0}):
        routes = _build_candidate_routes(stations, radius).where(
            col("distance_m") < radius
        )
        plans.append(materialize(_allocate_moves(stations, routes, max_rows_per_task)))
        stations = materialize(_get_remaining_imbalances(stations, plans[-1]))
    remaining_moves = _allocate_moves(
        stations, _build_candidate_routes(stations, radius_m), max_rows_per_task
    )
    return reduce(DataFrame.unionByName, plans, remaining_moves)


def _find_unbalanced_stations(readings: DataFrame) -> DataFrame:
    """Return stations that are not half full, with their `queue` and surplus or deficit in `bikes`."""
    excess = col("free_bikes") - shiftright(col("free_bikes") + col("empty_slots"), 1)
    return (
        get_latest_counts(readings)
        .where(excess != 0)
        .join(get_latest_station_positions(readings), list(STATION_KEY))
        .select(
            *STATION_KEY,
            *POSITION_COLUMNS,
            (excess > 0).alias("gives"),
            F.abs(excess).alias("bikes"),
        )
        .withColumn("queue", concat_ws(" ", "gives", *POSITION_COLUMNS, "city"))
    )


def _build_candidate_routes(stations: DataFrame, radius_m: float) -> DataFrame:
    queues = stations.select("city", "queue", "gives", *POSITION_COLUMNS).distinct()
    pairs = find_pairs_within_radius(
        queues.where("gives"), queues.where("NOT gives"), radius_m, same=["city"]
    )
    return pairs.selectExpr(
        "city",
        "origin.queue AS origin",
        "target.queue AS target",
        "floor(distance_m) AS distance_m",
    )


def _allocate_moves(
    stations: DataFrame, routes: DataFrame, max_rows_per_task: int
) -> DataFrame:
    """Allocate moves across all the given routes.

    Routes in different connected components are independent. Each task processes one partition
    (`part`): a city, or a connected component of an oversized city. If a partition is still too
    large, all routes that rank first at both endpoints are allocated in parallel across the
    cluster. This repeats until the partition is small enough or splits into components.
    """
    routes = materialize(routes.withColumn("part", col("city")))
    plans = []
    previous_dfs = []
    route_count_at_split = math.inf
    while True:
        with scratch_scope() as retain:
            endpoints = routes.select(
                "part", explode(array("origin", "target")).alias("queue")
            )
            stations = stations.drop("part").join(endpoints.distinct(), "queue")
            partition_keys = stations.select("part").union(routes.select("part"))
            large_partitions = materialize(
                find_large_groups(partition_keys, ["part"], max_rows_per_task)
            )
            if large_partitions.isEmpty():
                return reduce(
                    DataFrame.unionByName,
                    plans,
                    _allocate_by_partition(stations, routes),
                )

            small_partition_dfs = [
                df.join(large_partitions, "part", "anti") for df in (stations, routes)
            ]
            moves = _allocate_by_partition(*small_partition_dfs)
            stations, routes = (
                df.join(large_partitions, "part", "semi") for df in (stations, routes)
            )
            # Recomputing connected components is only worthwhile once the route count has halved.
            if 2 * (route_count := routes.count()) <= route_count_at_split:
                stations, routes = retain(stations), retain(
                    _partition_by_component(routes)
                )
                route_count_at_split = route_count
            else:
                # Range-partition by station id so no queue's running count needs a single task.
                range_partitioned = stations.repartitionByRange("queue", "station_id")
                stations = materialize(
                    range_partitioned.withColumn("band", spark_partition_id())
                )
                uncontested_moves = materialize(_serve_uncontested(stations, routes))
                moves = moves.unionByName(uncontested_moves)
                stations = retain(
                    _get_remaining_imbalances(stations, uncontested_moves)
                )
                for endpoint in ("origin", "target"):
                    routes = routes.join(
                        stations.select("queue").distinct().toDF(endpoint),
                        endpoint,
                        "semi",
                    )
                routes = retain(routes)
            plans.append(retain(moves))
        drop_materialized(*previous_dfs)
        previous_dfs = [stations, routes]


def _partition_by_component(routes: DataFrame) -> DataFrame:
    components = connected_components(
        routes.selectExpr("origin AS node", "target AS neighbor")
    )
    return routes.drop("part").join(components.toDF("origin", "part"), "origin")


def _serve_uncontested(stations: DataFrame, routes: DataFrame) -> DataFrame:
    """Allocate moves on the routes that rank first at both endpoints.

    Such a route exhausts the queue with fewer bikes, unless it ties on distance with another route
    at either endpoint. In that case only the two head stations can safely be matched.
    """
    queues = stations.groupBy("queue").agg(
        F.min(struct("station_id", "bikes")).alias("front"),
        F.sum("bikes").alias("total"),
    )
    enriched_routes = materialize(
        routes.join(queues.toDF("origin", "giver", "surplus"), "origin").join(
            queues.toDF("target", "taker", "need"), "target"
        )
    )
    route = struct(
        "distance_m", "giver", "taker", "origin", "target", "surplus", "need"
    )

    def get_best_routes(endpoint: str) -> DataFrame:
        best_by_distance = enriched_routes.groupBy(endpoint, "distance_m").agg(
            struct(
                F.min(route).alias("route"), count("*").alias(f"{endpoint}_ties")
            ).alias("tier")
        )
        return (
            best_by_distance.groupBy(endpoint)
            .agg(F.min("tier").alias("tier"))
            .select("tier.*")
        )

    has_no_ties = (col("origin_ties") == 1) & (col("target_ties") == 1)
    load = when(has_no_ties, least("route.surplus", "route.need")).otherwise(
        least("route.giver.bikes", "route.taker.bikes")
    )
    best_routes = get_best_routes("origin").join(get_best_routes("target"), "route")
    return _split_loads_by_station(
        materialize(best_routes.select("route.*", load.alias("load"))), stations
    )


def _split_loads_by_station(loads: DataFrame, stations: DataFrame) -> DataFrame:
    """Split queue-level loads into station-level moves with a range join on cumulative bike counts."""
    running_counts = with_running_count(
        stations, ["queue"], "station_id", col("band"), col("bikes")
    )

    def build_bucketed_ranges(endpoint: str) -> DataFrame:
        start = col("count_before")
        stop = least(start + col("bikes"), "load")
        buckets = sequence(
            *(shiftright(offset, _DISTANCE_BUCKET_BITS) for offset in (start, stop - 1))
        )
        return (
            running_counts.join(loads.withColumn("queue", col(endpoint)), "queue")
            .where(start < col("load"))
            .select(
                "city",
                col("origin").alias("load_id"),
                "distance_m",
                explode(buckets).alias("stretch"),
                struct("station_id", start.alias("start"), stop.alias("stop")).alias(
                    endpoint
                ),
            )
        )

    start = greatest("origin.start", "target.start")
    stop = least("origin.stop", "target.stop")
    return (
        build_bucketed_ranges("origin")
        .join(
            build_bucketed_ranges("target"),
            ["city", "load_id", "distance_m", "stretch"],
        )
        .where(
            (start < stop)
            & (shiftright(start, _DISTANCE_BUCKET_BITS) == col("stretch"))
        )
        .select(
            "city",
            col("origin.station_id").alias("from_station"),
            col("target.station_id").alias("to_station"),
            (stop - start).alias("bikes"),
            "distance_m",
        )
    )


def _get_remaining_imbalances(stations: DataFrame, moves: DataFrame) -> DataFrame:
    endpoints = explode(array("from_station", "to_station")).alias("station_id")
    moved_totals = (
        moves.select("city", endpoints, "bikes")
        .groupBy(*STATION_KEY)
        .agg(F.sum("bikes").alias("moved"))
    )
    return (
        stations.join(moved_totals, list(STATION_KEY), "left")
        .withColumn("bikes", col("bikes") - coalesce("moved", lit(0)))
        .where(col("bikes") > 0)
        .drop("moved")
    )


def _allocate_by_partition(stations: DataFrame, routes: DataFrame) -> DataFrame:
    # `stations` derives its `part` column from `routes`, so re-alias to avoid an ambiguous reference.
    aliased_routes = routes.select(*(col(name).alias(name) for name in routes.columns))
    return (
        stations.groupBy("part")
        .cogroup(aliased_routes.groupBy("part"))
        .applyInPandas(_allocate_greedily, _MOVES_SCHEMA)
    )


def _allocate_greedily(stations: pd.DataFrame, routes: pd.DataFrame) -> pd.DataFrame:
    """Allocate one partition's routes in priority order, requeuing any whose head stations change."""
    city = stations.city.min()
    remaining_bikes = dict(zip(stations.station_id, stations.bikes))
    queues = defaultdict(deque)
    for station_id, queue in sorted(zip(stations.station_id, stations.queue)):
        queues[queue].append(station_id)

    route_rows = zip(routes.distance_m, routes.origin, routes.target)
    heap = sorted(
        (distance, "", "", origin, target) for distance, origin, target in route_rows
    )
    moves = []
    while heap:
        distance, from_station, to_station, origin, target = heapq.heappop(heap)
        origin_queue = queues[origin]
        target_queue = queues[target]
        if (
            origin_queue
            and target_queue
            and (from_station, to_station) == (origin_queue[0], target_queue[0])
        ):
            load = min(remaining_bikes[from_station], remaining_bikes[to_station])
            moves.append((city, from_station, to_station, load, distance))
            for queue in (origin_queue, target_queue):
                remaining_bikes[queue[0]] -= load
                if not remaining_bikes[queue[0]]:
                    queue.popleft()
        if origin_queue and target_queue:
            heapq.heappush(
                heap, (distance, origin_queue[0], target_queue[0], origin, target)
            )
    return pd.DataFrame(moves)
