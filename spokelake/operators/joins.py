"""Join helpers for large and skewed inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the history and must not be broadcast.

    Spark estimates size from file size, and a few megabytes of Parquet can hold millions of rows.
    """
    return df.hint("merge")


def skew_join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with an aggregate grouped by `keys`, in a way that lets Spark split skewed partitions.

    Skew join optimization applies only when both sides come directly from a shuffle. Joining on a
    struct of the keys forces a separate shuffle of the aggregate and makes the join null-safe.
    """
    join_key = struct(*keys)
    keyed_aggregate = aggregate_df.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(keyed_aggregate, "_group", how)
        .drop("_group")
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Inner join on `keys`, salting each key in proportion to its row count.

    A key's rows in `right` are hashed into salt buckets of about `rows_per_slice` rows, and its
    rows in `left` are replicated to every bucket. Small keys get one bucket and no replication.
    Spark's built-in skew handling cannot do this, as it considers join input size, not output size.
    """
    keys = list(keys)
    bucket_counts = right.groupBy(*keys).agg(
        ceil(count("*") / rows_per_slice).alias("_slices")
    )
    salted_right = skew_join_aggregate(right, bucket_counts, keys).select(
        *right.columns, pmod(xxhash64(*right.columns), col("_slices")).alias("_slice")
    )
    replicated_left = skew_join_aggregate(left, bucket_counts, keys).select(
        *left.columns, explode(sequence(lit(0), col("_slices") - 1)).alias("_slice")
    )
    # A broadcast join would keep all of a key's salt buckets in the task that replicated its rows.
    return replicated_left.join(
        disable_broadcast(salted_right), [*keys, "_slice"]
    ).drop("_slice")
