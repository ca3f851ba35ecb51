"""Daily seasonality of a station or city: typical values per half-hour on weekdays and weekends.

A *period* is a half-hour of the UTC day, numbered 0 to 47 on weekdays and 48 to 95 on weekends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from spokelake.functions.times import (
    DAY,
    SLOTS_PER_DAY,
    is_weekend,
    period_number,
    slot_start,
)

# A count that exceeds an adjacent reading by more than this is treated as a sensor glitch.
GLITCH_JUMP_THRESHOLD = 50

# Pseudo-count used to shrink each period's level towards the overall mean.
_PRIOR_WEIGHT = 0.5


def get_trailing_window_start_slot(readings: DataFrame, days: int) -> int:
    """Return the first slot of the last `days` UTC days, ending on the latest reading's day."""
    last_day = readings.agg(period_number(F.max("ingestion_timestamp"), DAY)).first()[0]
    return ((last_day or 0) - days + 1) * SLOTS_PER_DAY


def slot_to_period(slot: Column) -> Column:
    """Map a half-hour slot number to its period."""
    day_offset = when(is_weekend(slot_start(slot)), SLOTS_PER_DAY).otherwise(0)
    return (day_offset + pmod(slot, lit(SLOTS_PER_DAY))).cast("int")


def smooth_by_period(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    reach: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sum `measures` per key and `period` of `slot`, smoothed over adjacent periods.

    Smoothing uses a triangular kernel that covers `reach` half-hours on each side.

    The `carry` columns are passed through in `carried`, an array of the period's own rows. Input
    already partitioned by `keys` is thus combined with its sums without a join or a shuffle.
    """
    offset, period = col("offset"), col("period")
    time_of_day = period % SLOTS_PER_DAY
    shifted_period = (
        period - time_of_day + pmod(time_of_day + offset, lit(SLOTS_PER_DAY))
    )
    weight = 1 - F.abs(offset) / (reach + 1)
    offsets = explode(sequence(lit(-reach), lit(reach)))
    period_aggs = [F.sum(value).alias(name) for name, value in measures.items()]
    smoothed_aggs = [F.sum(weight * col(name)).alias(name) for name in measures]

    by_period = df.groupBy(*keys, slot_to_period(col("slot")).alias("period"))
    if carry:
        exploded = (
            by_period.agg(*period_aggs, collect_list(struct(*carry)).alias("carried"))
            .withColumn("offset", offsets)
            .withColumn("carried", when(offset == 0, col("carried")))
        )
        smoothed_aggs.append(first("carried", ignorenulls=True).alias("carried"))
    else:
        # Each key has at most 96 rows here. Repartition first to avoid shuffling the exploded rows.
        exploded = (
            by_period.agg(*period_aggs).repartition(*keys).withColumn("offset", offsets)
        )
    return exploded.groupBy(*keys, shifted_period.alias("period")).agg(*smoothed_aggs)


def learn_seasonal_profile(
    df: DataFrame, keys: Sequence[str], value_col: str, reach: int
) -> DataFrame:
    """Return one row per key with `levels`, the smoothed means of `value_col` for all 96 periods."""
    smoothed = smooth_by_period(
        df, keys, {"total": col(value_col), "weight": lit(1)}, reach
    )
    stats_by_period = map_from_entries(
        collect_list(struct("period", struct("total", "weight")))
    )

    def period_level(period: Column) -> Column:
        stats, mean = col("seen")[period], col("mean")
        shrunk_mean = (stats["total"] + _PRIOR_WEIGHT * mean) / (
            stats["weight"] + _PRIOR_WEIGHT
        )
        return coalesce(shrunk_mean, mean)

    periods = sequence(lit(0), lit(2 * SLOTS_PER_DAY - 1))
    return (
        smoothed.groupBy(*keys)
        .agg(
            stats_by_period.alias("seen"),
            (F.sum("total") / F.sum("weight")).alias("mean"),
        )
        .select(*keys, transform(periods, period_level).alias("levels"))
    )


def seasonal_level_at(slot: Column) -> Column:
    """Look up the seasonal level for a slot number in the row's `levels` array."""
    return get("levels", slot_to_period(slot))
