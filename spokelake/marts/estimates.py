"""Compact approximations of the full history: HLL sketches, quantiles and a stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from spokelake.functions.availability import capacity_fill_ratio
from spokelake.marts.conventions import LOCAL_CONVENTIONS
from spokelake.marts.trends import explode_week_and_all_time
from spokelake.operators.rows import explode_key_values, get_top_n_per_key
from spokelake.schemas import STATION_KEY

# 2^14 registers keep a sketch under 17 KB, with a standard error of about 0.8%.
_SKETCH_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_daily_station_sketches(readings: DataFrame) -> DataFrame:
    """Count `readings` and build a mergeable HyperLogLog `sketch` of stations per city and day."""
    return readings.groupBy("city", "date").agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64(*STATION_KEY), _SKETCH_PRECISION).alias("sketch"),
    )


def approx_active_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per city and overall, weekly and all-time, from daily sketches."""
    area_by_level = {"all": lit("all"), "city": col("city")}
    return (
        sketches.withColumn(
            "period", explode_week_and_all_time(LOCAL_CONVENTIONS.week_start("date"))
        )
        .select("*", explode_key_values(area_by_level, "level", "area"))
        .groupBy("level", "area", "period")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_stations"),
        )
    )


def approx_fill_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 fill ratio (bikes / capacity) per city and week."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    fill_ratios = readings.select(
        "city",
        LOCAL_CONVENTIONS.week_start("date").alias("week_start"),
        capacity_fill_ratio().alias("fill"),
    )
    return (
        fill_ratios.filter(col("fill").isNotNull())
        .groupBy("city", "week_start")
        .agg(
            count("*").alias("readings"),
            percentile_approx(
                "fill", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("found"),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(quantiles)}
        )
        .drop("found")
    )


def dashboard_sample(
    readings: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` readings per city and day, with a sampling `weight`.

    Each reading gets an exponentially distributed sort key (`wait`), and the smallest keys are
    selected. The keys come from a hash of the reading's values, so the sample does not depend on
    row order. For a duplicated reading, only the `sample_size` smallest keys are generated: the
    gap between consecutive exponential order statistics is itself exponential, divided by the
    number of remaining duplicates.
    """
    strata_cols = ["city", "date"]
    value_cols = ["station_id", "ingestion_timestamp", "free_bikes", "empty_slots"]
    reading_cols = [*strata_cols, *value_cols]

    # xxhash64 skips nulls, so without the null flag (null, 5) and (5, null) would collide.
    row_hash = xxhash64(lit(seed), "copy_no", col("free_bikes").isNull(), *reading_cols)
    uniform = (shiftrightunsigned(row_hash, 11) + 1) / 2.0**53
    gap = -log(uniform) / (col("count") - col("copy_no") + 1)
    candidates = (
        readings.groupBy(*reading_cols)
        .count()
        .withColumn(
            "copy_no", explode(sequence(lit(1), least("count", lit(sample_size))))
        )
        .withColumn(
            "wait",
            F.sum(gap).over(Window.partitionBy(*reading_cols).orderBy("copy_no")),
        )
    )
    sampled = get_top_n_per_key(
        candidates, strata_cols, ["wait", *value_cols], sample_size, "sample_no"
    )

    row_count = count("*")
    weights = readings.groupBy(*strata_cols).agg(
        (row_count / least(row_count, lit(sample_size))).alias("weight")
    )
    return sampled.join(weights, strata_cols).select(
        *strata_cols, "sample_no", "weight", *value_cols
    )
