"""Not-null checks for the staging layer."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from spokelake.schemas import LONG, schema

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "station_id",
    "latitude",
    "longitude",
    "free_bikes",
    "empty_slots",
    "station_timestamp",
    "ingestion_timestamp",
    "city",
    "date",
)

NULL_COUNTS_SCHEMA = schema(**{f"{name}_nulls": LONG for name in REQUIRED_COLUMNS})


@dataclass(frozen=True)
class CheckReport:
    """The number of null values in each required column."""

    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())


def null_count_aggregates() -> list[Column]:
    """Return aggregates that count the nulls in each required column of the staged readings."""
    return [
        count_if(col(name).isNull()).alias(f"{name}_nulls") for name in REQUIRED_COLUMNS
    ]


def null_count_sum_aggregates() -> list[Column]:
    """Return aggregates that sum the partial counts produced by `null_count_aggregates`."""
    return [
        coalesce(F.sum(name), lit(0)).alias(name) for name in NULL_COUNTS_SCHEMA.names
    ]


def not_null_checks(staged_df: DataFrame) -> DataFrame:
    """Return one row per required column with its `failures` and `passed` flag, in one scan."""
    return _unpivot_null_counts(staged_df.agg(*null_count_aggregates()))


def build_checks_from_counts(counts_df: DataFrame) -> DataFrame:
    """Build the `not_null_checks` result from pre-aggregated null counts, such as a summary's."""
    return _unpivot_null_counts(counts_df.agg(*null_count_sum_aggregates()))


def report_checks(checks: DataFrame) -> CheckReport:
    """Evaluate the nine checks, log the outcome and return the report."""
    report = CheckReport({row.column_name: row.failures for row in checks.collect()})
    if report.passed:
        log.info("All %d not-null checks passed", len(report.failures))
    else:
        log.warning("Not-null checks failed; nulls per column: %s", report.failures)
    return report


def _unpivot_null_counts(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.toDF(*REQUIRED_COLUMNS)
        .unpivot([], list(REQUIRED_COLUMNS), "column_name", "failures")
        .withColumn("passed", col("failures") == 0)
    )
