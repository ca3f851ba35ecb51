"""DataFrame helpers for selecting and reshaping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, row_number, struct
from pyspark.sql.types import StructType

from spokelake.scratch import materialize


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer can recognize as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).filter(lit(False))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters and projections recompute it.

    Predicate pushdown inlines a projected expression into each filter, but Spark never inlines
    the input of a generator.
    """
    return df.select("*", explode(array(value)).alias(name))


def explode_key_values(
    values: Mapping[str, Column], key_col: str, value_col: str
) -> Column:
    """Return a generator expression that emits one (`key_col`, `value_col`) row per entry."""
    entries = (
        struct(lit(key).alias(key_col), value.alias(value_col))
        for key, value in values.items()
    )
    return inline(array(*entries))


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of the `order_by` columns for each key. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    max_struct = F.max(struct(*order_by)).alias("greatest")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "greatest.*")


def get_latest_values(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's `value_cols` at its latest `time_col`, breaking ties by greatest value.

    Best for slowly changing values: hash aggregation deduplicates them, leaving few rows to sort.
    """
    last_seen = df.groupBy(*keys, *value_cols).agg(F.max(time_col).alias(time_col))
    return get_max_per_key(last_seen, keys, [time_col, *value_cols]).drop(time_col)


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows at each key's latest `time_col`, including ties.

    Best for wide rows. Most keys share a few latest timestamps, so filtering on those first avoids
    shuffling the rest of the table by key.
    """
    latest_per_key = materialize(df.groupBy(*keys).agg(F.max(time_col).alias(time_col)))
    latest_times = materialize(latest_per_key.select(time_col).distinct())
    candidates = df.join(latest_times, time_col, "left_semi")
    return candidates.join(latest_per_key, latest_per_key.columns, "left_semi").select(
        *df.columns
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` appears in the materialized `keys_df`.

    Best for monotonically increasing keys, where the range filter lets the scan skip files.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    in_range = df.filter(col(key).between(lit(min_key), lit(max_key)))
    return in_range.join(keys_df, key, "left_semi").select(*df.columns)


def find_large_groups(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys that have more than `threshold` rows."""
    return df.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `rank_col`.

    Spark applies the limit in every task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )
