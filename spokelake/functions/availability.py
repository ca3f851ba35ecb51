"""Additive bike availability measures, stored as sums and counts so they roll up to any grain.

`with_availability_measures` adds the row-level measures and `totals` aggregates them. Totals can be
re-aggregated any number of times, and the means and rates below are derived from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

# Sum counts as doubles, which are exact up to 2^53 and do not overflow on an extreme value.
_OBSERVED_CAPACITY_SQL = "double(free_bikes) + empty_slots"
_CAPACITY_SQL = f"coalesce(slots, {_OBSERVED_CAPACITY_SQL})"
_FILL_RATIO_SQL = f"try_divide(free_bikes, {_CAPACITY_SQL})"

_SHARES = {
    "readings": "1L",
    "empty_readings": "bigint(free_bikes <=> 0)",
    "full_readings": "bigint(empty_slots <=> 0)",
    "bikes_sum": "double(free_bikes)",
    "bikes_count": "bigint(free_bikes IS NOT NULL)",
    "docks_sum": "double(empty_slots)",
    "docks_count": "bigint(empty_slots IS NOT NULL)",
    "capacity_sum": _CAPACITY_SQL,
    "capacity_count": f"bigint({_CAPACITY_SQL} IS NOT NULL)",
    "fill_sum": _FILL_RATIO_SQL,
    "fill_count": f"bigint({_FILL_RATIO_SQL} IS NOT NULL)",
}


def with_availability_measures(readings: DataFrame) -> DataFrame:
    """Add the measure columns to each reading. Input that already has them all is unchanged."""
    if _SHARES.keys() <= set(readings.columns):
        return readings
    return readings.withColumns(
        {name: expr(sql_expr) for name, sql_expr in _SHARES.items()}
    )


def totals(where: Column | None = None) -> list[Column]:
    """Return a sum aggregate for each measure. Spark prunes those a query does not use."""
    if where is None:
        return [F.sum(name).alias(name) for name in _SHARES]
    return [F.sum(when(where, col(name))).alias(name) for name in _SHARES]


def mean(measure: str) -> Column:
    """Return the mean of non-null `bikes`, `docks`, `capacity` or `fill` values; null if none."""
    return try_divide(f"{measure}_sum", f"{measure}_count")


def availability_rate() -> Column:
    """Return mean bikes / (mean bikes + mean docks), or null if the denominator is 0."""
    return try_divide(mean("bikes"), mean("bikes") + mean("docks"))


def share_empty() -> Column:
    """Return the fraction of all readings with no bikes."""
    return try_divide("empty_readings", "readings")


def share_full() -> Column:
    """Return the fraction of all readings with no free docks."""
    return try_divide("full_readings", "readings")


def capacity_fill_ratio() -> Column:
    """Return bikes / declared capacity per reading, using bikes + docks if capacity is null."""
    return expr(_FILL_RATIO_SQL)


def observed_fill() -> Column:
    """Return bikes / (bikes + docks) per reading, or null unless `has_observed_fill` is true."""
    return when(has_observed_fill(), col("free_bikes") / expr(_OBSERVED_CAPACITY_SQL))


def pooled_fill_ratio() -> Column:
    """Return the aggregate sum(bikes) / sum(bikes + docks). Expects readings with both counts."""
    return expr(f"try_divide(sum(double(free_bikes)), sum({_OBSERVED_CAPACITY_SQL}))")


def has_usable_counts() -> Column:
    """Check that both of a reading's counts are non-null and non-negative."""
    return (col("free_bikes") >= 0) & (col("empty_slots") >= 0)


def has_observed_fill() -> Column:
    """Check that a reading has valid counts that are not both 0."""
    return has_usable_counts() & ((col("free_bikes") > 0) | (col("empty_slots") > 0))


def service_state() -> Column:
    """Classify a reading as `empty` (no bikes), `full` (no docks), `offline` (both) or `normal`."""
    no_bikes = col("free_bikes") == 0
    no_docks = col("empty_slots") == 0
    return (
        when(no_bikes & no_docks, "offline")
        .when(no_bikes, "empty")
        .when(no_docks, "full")
        .otherwise("normal")
    )
