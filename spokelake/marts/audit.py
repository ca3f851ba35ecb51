"""Control totals for reconciling published marts between builds."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from spokelake.marts.definitions import MARTS


def compute_control_totals(
    read_mart: Callable[[str], DataFrame], *group_cols: str
) -> DataFrame:
    """Compute the row count, date range, control total and mean free bikes of each mart.

    `group_cols` may include `city` and `day` to break the totals down further.
    """
    mart_dfs = [
        read_mart(mart.name).select(
            lit(mart.name).alias("mart"),
            "city",
            col(mart.day).alias("day"),
            col(mart.control).alias("control"),
            "avg_free_bikes",
        )
        for mart in MARTS
    ]
    return (
        reduce(DataFrame.unionByName, mart_dfs)
        .groupBy("mart", *group_cols)
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("control").alias("total"),
            avg("avg_free_bikes").alias("mean_free_bikes"),
        )
    )
