"""Imputation of station bike counts for half-hour slots with no reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

from spokelake.functions.times import slot_start
from spokelake.models.rhythm import (
    GLITCH_JUMP_THRESHOLD,
    learn_seasonal_profile,
    seasonal_level_at,
)
from spokelake.operators.joins import disable_broadcast
from spokelake.operators.sequences import with_next_row
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize


def impute_gaps(slots: DataFrame, autocorrelation: float = 0.92) -> DataFrame:
    """Impute `estimated_bikes` for each missing `slot` between a station's first and last readings.

    The estimate is the station's seasonal level at that time of day, plus the decayed residuals
    of the readings before and after the gap. `autocorrelation` is the fraction of a residual that
    remains after one half-hour slot. Short gaps are therefore interpolated almost linearly, while
    long gaps follow the seasonal profile.
    """
    timestamped = slots.select(
        *STATION_KEY, "slot", "free_bikes", slot_start(col("slot")).alias("at")
    )
    reading_pairs = materialize(
        with_next_row(
            timestamped, STATION_KEY, "at", ["slot", "free_bikes"]
        ).selectExpr(
            *STATION_KEY,
            "slot",
            "free_bikes AS bikes",
            "next.slot AS next_slot",
            "next.free_bikes AS next_bikes",
        )
    ).withColumns(
        {
            "bikes": _replace_glitch("bikes", "next_bikes"),
            "next_bikes": _replace_glitch("next_bikes", "bikes"),
        }
    )
    seasonal_profile = learn_seasonal_profile(
        reading_pairs, STATION_KEY, "bikes", reach=2
    )

    prev_slot = col("slot")
    missing_slot = col("missing")
    next_slot = col("next_slot")
    prev_decay = F.pow(lit(autocorrelation), missing_slot - prev_slot)
    next_decay = F.pow(lit(autocorrelation), next_slot - missing_slot)
    residual = (
        prev_decay * (1 - next_decay**2) * (col("bikes") - seasonal_level_at(prev_slot))
        + next_decay
        * (1 - prev_decay**2)
        * (col("next_bikes") - seasonal_level_at(next_slot))
    ) / (1 - (prev_decay * next_decay) ** 2)
    return (
        reading_pairs.filter(next_slot > prev_slot + 1)
        .join(disable_broadcast(seasonal_profile), list(STATION_KEY))
        .withColumn("missing", explode(sequence(prev_slot + 1, next_slot - 1)))
        .select(
            *STATION_KEY,
            missing_slot.alias("slot"),
            greatest(seasonal_level_at(missing_slot) + residual, lit(0.0)).alias(
                "estimated_bikes"
            ),
        )
    )


def impute_with_holdout(slots: DataFrame, is_holdout: Column) -> DataFrame:
    """Run `impute_gaps` without the holdout readings, and join their counts as `actual_bikes`."""
    slots = materialize(slots.select(*STATION_KEY, "slot", "free_bikes"))
    return (
        impute_gaps(slots.filter(~is_holdout))
        .join(
            disable_broadcast(slots.filter(is_holdout)), [*STATION_KEY, "slot"], "left"
        )
        .select(
            *STATION_KEY,
            slot_start(col("slot")).alias("slot_start"),
            col("free_bikes").alias("actual_bikes"),
            "estimated_bikes",
        )
    )


def _replace_glitch(count_col: str, neighbor_col: str) -> Column:
    is_glitch = col(count_col) - col(neighbor_col) > GLITCH_JUMP_THRESHOLD
    return when(is_glitch, col(neighbor_col)).otherwise(col(count_col))
