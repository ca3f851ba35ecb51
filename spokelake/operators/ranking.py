"""Exact ranks and running counts for groups that may be too large to sort in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, coalesce, col, floor, lit, struct, when

from spokelake.operators.joins import disable_broadcast
from spokelake.operators.rows import find_large_groups
from spokelake.scratch import materialize

# Maximum number of rows in a group that is sorted in a single task.
MAX_SORTED_GROUP_ROWS = 500_000

_NUM_RATE_BUCKETS = 4096


def with_running_count(
    df: DataFrame, keys: Sequence[str], order_col: str, band: Column, weight: Column
) -> DataFrame:
    """Add `count_before` and `count_total`, the summed weights of a key's preceding and all rows.

    Rows are ordered by the bucket expression `band`, then by `order_col`, which must be unique
    within a bucket. Each bucket is sorted independently, and only bucket totals are combined.
    """
    bucketed = df.withColumns({"_band": band, "_weight": weight})
    # Join on a struct to make the join null-safe.
    bucket_key = struct(*keys, "_band")
    key_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            bucket_key.alias("_band_key"),
            (F.sum("_weight").over(key_window.orderBy("_band")) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(key_window).alias("count_total"),
        )
    )
    bucket_window = Window.partitionBy("_band_key").orderBy(order_col)
    return (
        bucketed.withColumn("_band_key", bucket_key)
        .withColumn(
            "count_before", F.sum("_weight").over(bucket_window) - col("_weight")
        )
        .join(offsets, "_band_key")
        .withColumn("count_before", col("count_before") + col("_offset"))
        .drop("_band", "_weight", "_band_key", "_offset")
    )


def with_rate_rank(
    df: DataFrame,
    keys: Sequence[str],
    rate: str,
    name: str,
    nulls_first: bool = False,
    max_sorted_group_rows: int = MAX_SORTED_GROUP_ROWS,
) -> DataFrame:
    """Add the 1-based rank by ascending `rate` within `keys`. Ties share a rank and leave gaps.

    The input is materialized and its group sizes are checked first. If all groups are small, a
    single window ranks them. Otherwise, rows are counted per distinct rate and ranked in range
    buckets, which are narrowest between -1 and 1.
    """
    df = materialize(df)
    sort_key = coalesce(rate, lit(-math.inf if nulls_first else math.inf))
    if find_large_groups(df, keys, max_sorted_group_rows).isEmpty():
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(sort_key))
        return df.withColumn(name, rank.cast("long"))

    with_sort_key = df.withColumn("_rate", sort_key)
    rate_counts = with_sort_key.groupBy(*keys, "_rate").count()
    bucket = floor(atan("_rate") * _NUM_RATE_BUCKETS)
    join_key = struct(*keys, "_rate")
    ranks = with_running_count(rate_counts, keys, "_rate", bucket, col("count")).select(
        join_key.alias("_tie"), (col("count_before") + 1).alias(name)
    )
    ranked = with_sort_key.withColumn("_tie", join_key).join(
        disable_broadcast(ranks), "_tie"
    )
    return ranked.select(*df.columns, name)


def exact_quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Return an aggregate for the value at rank `ceil(n * numerator / denominator)` of n values.

    The input must have one row per distinct value, with `count_before` and `count_total` columns.
    """
    is_at_or_below_quantile = (
        col("count_before") * denominator < col("count_total") * numerator
    )
    return F.max(when(is_at_or_below_quantile, col(value_col)))
