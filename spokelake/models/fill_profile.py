"""Per-city fill profiles learned from historical readings, to replace the default profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from spokelake.functions.availability import has_observed_fill, pooled_fill_ratio
from spokelake.functions.times import SLOTS_PER_DAY, slot_number, slot_start
from spokelake.models.rhythm import learn_seasonal_profile, seasonal_level_at
from spokelake.schemas import FILL_PROFILES_SCHEMA
from spokelake.scratch import materialize


def learn_fill_profile(
    readings: DataFrame, first_slot: int, days: int = 7
) -> DataFrame:
    """Predict each city's fill `factor` per half-hour slot for `days` days from `first_slot`.

    Training uses only earlier readings. `observed_fill` holds the actual value, where available.
    """
    observed_fills = materialize(
        readings.filter(has_observed_fill())
        .groupBy("city", slot_number("ingestion_timestamp").alias("slot"))
        .agg(pooled_fill_ratio().alias("observed_fill"))
    )
    slot = col("slot")
    forecast_slots = sequence(
        lit(first_slot).cast("long"), lit(first_slot + days * SLOTS_PER_DAY - 1)
    )
    return (
        learn_seasonal_profile(
            observed_fills.filter(slot < first_slot), ["city"], "observed_fill", reach=3
        )
        .withColumn("slot", explode(forecast_slots))
        .select("city", slot, least(seasonal_level_at(slot), lit(1.0)).alias("factor"))
        .join(observed_fills, ["city", "slot"], "left")
        .select("city", slot_start(slot).alias("instant"), "observed_fill", "factor")
    )


def to_fill_profile(learned_factors: DataFrame) -> DataFrame:
    """Project the learned factors onto the fill profile schema used by backfills."""
    return learned_factors.select(*FILL_PROFILES_SCHEMA.names)
