"""Running totals and maxima over groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

_BLOCK_BITS = 16


def with_sort_index(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-sort the rows and add a unique, non-consecutive index that increases with `order_by`.

    The index is nondeterministic across recomputations, so the result must be materialized.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def sort_index_block(index_col: str) -> Column:
    """Return a `block` expression for rows ordered by a `with_sort_index` column."""
    return shiftright(index_col, _BLOCK_BITS)


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in each group.

    `block` splits each group into contiguous blocks and must be non-decreasing along `order_by`.
    Each block is sorted separately, and only the block totals are combined across a group.
    `group_cols` and `block` must not be null. `df` is read twice, so it should be materialized.
    """
    partials = _with_preceding_aggregates(df, F.sum, value, group_cols, order_by, block)
    total = zeroifnull("_carried") + zeroifnull("_within")
    return partials.withColumn(output_col, total).drop("_carried", "_within")


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Like `with_preceding_sum`, but add the maximum preceding `value`, or null if there is none."""
    partials = _with_preceding_aggregates(df, F.max, value, group_cols, order_by, block)
    return partials.withColumn(output_col, greatest("_carried", "_within")).drop(
        "_carried", "_within"
    )


def _with_preceding_aggregates(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add aggregates of preceding blocks (`_carried`) and preceding rows in the block (`_within`)."""
    df = df.withColumns({"_block": block, "_value": value})
    block_key = [*group_cols, "_block"]

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_totals = df.groupBy(*block_key).agg(agg_func("_value").alias("_value"))
    preceding_totals = block_totals.select(
        *block_key, aggregate_preceding(group_cols, ["_block"]).alias("_carried")
    )
    joined = df.join(preceding_totals, block_key)
    return joined.withColumn("_within", aggregate_preceding(block_key, order_by)).drop(
        "_block", "_value"
    )
