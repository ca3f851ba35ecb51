"""One-hour-ahead station forecasts: the free bike count and the probability of being empty.

Both models are regressions on the station's lagged counts and its daily seasonality. They train
on the half-hour slots before `first_slot` and predict from `first_slot` onward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from spokelake.functions.times import SLOTS_PER_DAY, slot_start
from spokelake.models.rhythm import (
    GLITCH_JUMP_THRESHOLD,
    slot_to_period,
    smooth_by_period,
)
from spokelake.operators.joins import disable_broadcast
from spokelake.schemas import STATION_KEY
from spokelake.scratch import materialize

HORIZON_SLOTS = 2

# Larger changes come from rebalancing vans and glitches. Clip them so they do not distort the fit.
_MAX_CHANGE = 10

_CHANGE_FEATURES = ("usual_change", "below_usual", "last_step", "last_hour")


def forecast_free_bikes(slots: DataFrame, first_slot: int) -> DataFrame:
    """Compute `predicted_bikes` for each slot whose station has a reading one hour earlier."""
    examples = _build_examples(slots, first_slot)
    predicted_change = _fit_linear_score(
        LinearRegression(fitIntercept=False, solver="normal", regParam=1e-3),
        examples.filter(_is_training_row(first_slot)),
        features=[col(name) for name in _CHANGE_FEATURES],
        label=_clip_change(col("actual_bikes") - col("bikes")),
    )
    predicted_bikes = col("bikes") + (
        0.0 if predicted_change is None else predicted_change
    )
    return examples.filter(col("slot") >= first_slot).select(
        *STATION_KEY,
        slot_start(col("slot")).alias("slot_start"),
        "earlier_bikes",
        "actual_bikes",
        greatest(predicted_bikes, lit(0.0)).alias("predicted_bikes"),
    )


def predict_empty_station(slots: DataFrame, first_slot: int) -> DataFrame:
    """Predict the `probability` that a station is empty, given it had bikes one hour earlier."""
    examples = (
        _build_examples(slots, first_slot)
        .filter(col("earlier_bikes") > 0)
        .withColumn("ran_empty", col("actual_bikes") == 0)
    )
    log_odds = _fit_linear_score(
        LogisticRegression(regParam=1e-5, maxIter=30, tol=1e-4),
        examples.filter(_is_training_row(first_slot)),
        features=[
            *(col(name) for name in _CHANGE_FEATURES),
            log(greatest("bikes", lit(1))),
            log1p(greatest(col("bikes") + col("usual_change"), lit(0))),
            log1p(F.abs("last_step") + F.abs("last_hour")),
            log1p("usual_swing"),
            sqrt("usually_empty"),
        ],
        label=col("ran_empty"),
    )
    # If no model can be fitted, assume the probability decays exponentially with the bike count.
    fallback_probability = F.pow(lit(0.25), col("earlier_bikes"))
    probability = fallback_probability if log_odds is None else 1 / (1 + exp(-log_odds))
    return examples.filter(col("slot") >= first_slot).select(
        *STATION_KEY,
        slot_start(col("slot")).alias("slot_start"),
        "ran_empty",
        probability.alias("probability"),
    )


def _build_examples(slots: DataFrame, first_slot: int) -> DataFrame:
    """Build one example per target reading, with the features available one hour earlier."""

    def shrunk_mean(total: Column) -> Column:
        return total / (col("weight") + 1)

    # Materialize totals rather than ratios: their lower cardinality makes them smaller to store.
    return materialize(
        _with_seasonal_features(_with_lag_features(slots), first_slot)
    ).withColumns(
        {
            "usual_change": shrunk_mean(col("change")),
            "usual_swing": shrunk_mean(col("swing")),
            "usually_empty": shrunk_mean(col("empty")),
            "below_usual": _clip_change(
                shrunk_mean(col("level") - col("weight") * col("bikes"))
            ),
        }
    )


def _with_lag_features(slots: DataFrame) -> DataFrame:
    # A station has at most 48 rows a day, so partitioning by station is safe and lets one task
    # aggregate its seasonal features.
    slot = col("slot")
    station_window = Window.partitionBy(*STATION_KEY).orderBy("slot")

    def lagged_bikes(lag: int) -> Column:
        offset = -(HORIZON_SLOTS + lag)
        return F.max("free_bikes").over(station_window.rangeBetween(offset, offset))

    earlier_bikes = col("earlier_bikes")
    previous_bikes = coalesce("one_before", "two_before")
    bikes = when(
        earlier_bikes - previous_bikes > GLITCH_JUMP_THRESHOLD, previous_bikes
    ).otherwise(earlier_bikes)

    def change_since(lag_col: str) -> Column:
        change = bikes - col(lag_col)
        return when(
            F.abs(change) <= GLITCH_JUMP_THRESHOLD, _clip_change(change)
        ).otherwise(0)

    return (
        slots.withColumns(
            {
                "earlier_bikes": lagged_bikes(0),
                "one_before": lagged_bikes(1),
                "two_before": lagged_bikes(2),
            }
        )
        .filter(earlier_bikes.isNotNull())
        .select(
            *STATION_KEY,
            slot,
            earlier_bikes,
            col("free_bikes").alias("actual_bikes"),
            bikes.alias("bikes"),
            change_since("one_before").alias("last_step"),
            change_since("two_before").alias("last_hour"),
        )
    )


def _with_seasonal_features(lagged: DataFrame, first_slot: int) -> DataFrame:
    """Add the station's seasonal totals for each row's time of day, defaulting to zero.

    Training examples use out-of-fold totals: even days use only odd days, and vice versa.
    Otherwise, target leakage would make the regression overweight the seasonal features.
    """
    slot = col("slot")
    change = _clip_change(col("actual_bikes") - col("bikes"))
    measures = {
        "weight": lit(1),
        "level": when(
            col("bikes") - col("actual_bikes") <= GLITCH_JUMP_THRESHOLD, col("bikes")
        ),
        "change": change,
        "swing": F.abs(change),
        "empty": (col("actual_bikes") == 0).cast("int"),
    }
    # Readings with a null city or station ID could be from any station, so exclude them from totals.
    is_trainable = (
        _is_training_row(first_slot) & isnotnull("city") & isnotnull("station_id")
    )
    folds = {"even": _slot_to_day(slot) % 2 == 0, "odd": _slot_to_day(slot) % 2 != 0}
    fold_measures = {
        f"{name}_{fold}": when(col(f"learnt_{fold}"), col(name))
        for name in measures
        for fold in folds
    }
    training_flags = {
        f"learnt_{fold}": is_trainable & in_fold for fold, in_fold in folds.items()
    }
    with_measures = lagged.withColumns(measures | training_flags)
    passthrough_cols = [name for name in lagged.columns if name not in STATION_KEY]

    def out_of_fold_total(name: str) -> Column:
        return sum(
            coalesce(
                when((slot >= first_slot) | ~in_fold, col(f"{name}_{fold}")), lit(0.0)
            )
            for fold, in_fold in folds.items()
        )

    return (
        smooth_by_period(
            with_measures, STATION_KEY, fold_measures, reach=2, carry=passthrough_cols
        )
        .select(*STATION_KEY, *fold_measures, inline("carried"))
        .select(
            *lagged.columns, *(out_of_fold_total(name).alias(name) for name in measures)
        )
    )


def _fit_linear_score(
    estimator: Estimator, examples: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Fit a model and return its linear score as a column, or None if the label never varies."""
    feature_vector = array_to_vector(array(*features).cast("array<double>"))
    training_df = examples.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    model = estimator.fit(training_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def _is_training_row(first_slot: int) -> Column:
    """Check whether a reading was available at the time of the first prediction."""
    return col("slot") <= first_slot - HORIZON_SLOTS


def _slot_to_day(slot: Column) -> Column:
    return floor(slot / SLOTS_PER_DAY)


def _clip_change(change: Column) -> Column:
    return least(greatest(change, lit(-_MAX_CHANGE)), lit(_MAX_CHANGE))
