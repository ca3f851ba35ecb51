"""Origin-destination trip estimates for feeds that publish no trip data."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, monotonically_increasing_id

from spokelake.activity.daily import station_flows
from spokelake.geo.positions import get_latest_station_positions
from spokelake.operators.joins import disable_broadcast
from spokelake.operators.proximity import find_pairs_within_radius
from spokelake.operators.rows import find_large_groups
from spokelake.schemas import STATION_KEY
from spokelake.scratch import drop_materialized, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of routes a city can have and still be fitted in a single task.
MAX_ROUTES_PER_TASK = 500_000

_ROUTE_COLUMNS = ["city", "from_station", "to_station", "distance_m"]


def trip_flow_estimate(
    readings: DataFrame,
    radius_m: float = 1500,
    decay_m: float = 500,
    iterations: int = 10,
    max_routes_per_task: int = MAX_ROUTES_PER_TASK,
) -> DataFrame:
    """Estimate trips between nearby stations in a city using a gravity model.

    Each route starts with exp(-distance / decay_m) trips. Iterative proportional fitting then scales
    each station's inbound routes to its returns, followed by its outbound routes to its pickups.

    Cities are split by route count. Each small city is fitted in one task after a single shuffle.
    Larger ones are fitted across the cluster, with two joins per iteration.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    routes = materialize(_build_candidate_routes(readings, radius_m, decay_m))
    large_cities = materialize(find_large_groups(routes, ["city"], max_routes_per_task))
    if large_cities.isEmpty():
        return _fit_by_city(routes, iterations)
    return _fit_by_city(
        routes.join(large_cities, "city", "left_anti"), iterations
    ).unionByName(
        _fit_by_joins(
            materialize(routes.join(large_cities, "city", "left_semi")), iterations
        )
    )


def _build_candidate_routes(
    readings: DataFrame, radius_m: float, decay_m: float
) -> DataFrame:
    # The generated ids are only surrogate join keys. Materialize them first so they stay stable.
    stations = materialize(
        station_flows(readings)
        .groupBy(*STATION_KEY)
        .agg(F.sum("pickups").alias("pickups"), F.sum("returns").alias("returns"))
        .join(get_latest_station_positions(readings), list(STATION_KEY))
        .withColumn("number", monotonically_increasing_id())
    )
    origins = stations.where(col("pickups") > 0)
    targets = stations.where(col("returns") > 0)
    return (
        find_pairs_within_radius(origins, targets, radius_m, same=["city"])
        .where(col("origin.number") != col("target.number"))
        .select(
            "city",
            col("origin.station_id").alias("from_station"),
            col("target.station_id").alias("to_station"),
            "distance_m",
            exp(-col("distance_m") / decay_m).alias("trips"),
            "origin.pickups",
            "target.returns",
            col("origin.number").alias("origin"),
            col("target.number").alias("target"),
        )
    )


def _fit_by_city(routes: DataFrame, iterations: int) -> DataFrame:
    def fit_city(city_routes: pd.DataFrame) -> pd.DataFrame:
        for _ in range(iterations):
            for endpoint, total_column in (
                ("target", "returns"),
                ("origin", "pickups"),
            ):
                city_routes["trips"] *= city_routes[total_column] / city_routes.groupby(
                    endpoint
                )["trips"].transform("sum")
        return city_routes[[*_ROUTE_COLUMNS, "trips"]]

    return routes.groupBy("city").applyInPandas(
        fit_city, routes.select(*_ROUTE_COLUMNS, "trips").schema
    )


def _fit_by_joins(routes: DataFrame, iterations: int) -> DataFrame:
    """Fit the model with joins, updating per-station balancing factors instead of rewriting routes."""
    origin_factors = routes.select("origin", lit(1.0).alias("factor")).distinct()
    previous_dfs = []
    for _ in range(iterations):
        target_factors = materialize(
            _compute_balancing_factors(routes, origin_factors, "target", "returns")
        )
        drop_materialized(*previous_dfs)
        previous_dfs = [target_factors]
        origin_factors = _compute_balancing_factors(
            routes, target_factors, "origin", "pickups"
        )
    trips = col("trips") * col("leaving") * col("arriving")
    return (
        routes.join(
            disable_broadcast(origin_factors.toDF("origin", "leaving")), "origin"
        )
        .join(target_factors.toDF("target", "arriving"), "target")
        .select(*_ROUTE_COLUMNS, trips.alias("trips"))
    )


def _compute_balancing_factors(
    routes: DataFrame, opposite_factors: DataFrame, endpoint: str, total_column: str
) -> DataFrame:
    """Compute the `factor` per `endpoint` that scales its trips to `total_column`, given `opposite_factors`."""
    weighted_sum = F.sum(col("trips") * col("factor"))
    return (
        routes.join(disable_broadcast(opposite_factors), opposite_factors.columns[0])
        .groupBy(endpoint)
        .agg((F.max(total_column) / weighted_sum).alias("factor"))
    )
