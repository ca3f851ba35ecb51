"""Batch jobs run on a data directory. Each writes to a new scratch location and reads it back."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, unix_micros, when
from pyspark.sql.types import StructType

from spokelake.ingestion.inputs import read_listed_networks
from spokelake.ingestion.quarantine import Quarantine
from spokelake.marts.audit import compute_control_totals
from spokelake.marts.conventions import (
    CLOUD_CONVENTIONS,
    LOCAL_CONVENTIONS,
    MartConventions,
)
from spokelake.operators.rows import get_max_per_key, create_empty_df
from spokelake.plans import backfill
from spokelake.plans.ingest import ingest_payloads
from spokelake.plans.scheduled_run import (
    ServiceUnreachable,
    ingest_and_publish,
    poll_and_publish,
)
from spokelake.plans.warehouse import Warehouse
from spokelake.schemas import EPOCH_READINGS_SCHEMA, STATION_KEY
from spokelake.scratch import materialize, new_scratch_location, scratch_scope
from spokelake.sources.raw_folder import PARTITION_COLUMNS, RawFolder, log_manifest
from spokelake.sources.spellings import match_city_spellings
from spokelake.sources.tables import (
    read_major_cities,
    read_payloads,
    read_readings,
    read_table,
    create_scratch_raw_table,
    get_table_location,
    write_table,
)
from spokelake.sources.transports import RecordedTransport

_RUN_LOG_SCHEMA = """poll_at timestamp, city string, poll_failed boolean, rows_written long, readings long,
    latest_date date, total_stations long, avg_availability_rate double"""


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed networks' payloads into a new raw table and return its rows."""
    raw = RawFolder(spark, new_scratch_location(spark, "raw"))
    quarantine = Quarantine(spark, new_scratch_location(spark, "quarantine"))
    networks = read_listed_networks(spark, data_dir)
    log_manifest(
        ingest_payloads(read_payloads(spark, data_dir), networks, raw, quarantine)
    )
    return raw.read()


def ingest_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new polls into the existing history, rebuild the marts, and return the city mart."""
    warehouse = _create_scratch_warehouse(spark)
    report = ingest_and_publish(
        read_payloads(spark, data_dir),
        read_listed_networks(spark, data_dir),
        create_scratch_raw_table(spark, data_dir),
        Quarantine(spark, new_scratch_location(spark, "quarantine")),
        warehouse,
    )
    log_manifest(report.manifest)
    return warehouse.mart("city_comparison")


def poll_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded poll as a scheduled run and return the city metrics after each run."""
    raw, warehouse = _publish_history(spark, data_dir)
    transport = RecordedTransport(read_table(spark, data_dir, "feed_replies"))
    sinks = raw, Quarantine(spark, new_scratch_location(spark, "quarantine")), warehouse
    landing_path = new_scratch_location(spark, "landing")
    run_log_path = new_scratch_location(spark, "runs")
    empty_df = create_empty_df(spark, StructType.fromDDL(_RUN_LOG_SCHEMA))
    empty_df.write.parquet(run_log_path)
    for poll_at, networks in transport.polls(
        materialize(read_listed_networks(spark, data_dir))
    ):
        with scratch_scope():
            try:
                report = poll_and_publish(
                    transport, landing_path, poll_at, networks, *sinks
                )
            except ServiceUnreachable:
                report = None
            city_metrics = _get_city_metrics(
                warehouse, report.manifest if report else empty_df
            )
            status_columns = {
                "poll_at": lit(poll_at),
                "poll_failed": lit(report is None),
            }
            city_metrics.withColumns(status_columns).write.mode("append").parquet(
                run_log_path
            )
    return spark.read.schema(_RUN_LOG_SCHEMA).parquet(run_log_path)


def expire_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 14-day retention to raw partitions and reconcile their row counts with the marts."""
    raw, warehouse = _publish_history(spark, data_dir)
    today = max(raw.dates(), default=date.today())
    counts_before = materialize(_count_rows_per_partition(raw, "rows_before"))
    expired = raw.expire(14, today).select(
        *PARTITION_COLUMNS, lit(True).alias("expired")
    )
    mart_by_partition = warehouse.mart("station_utilization").groupBy(
        *PARTITION_COLUMNS
    )
    return (
        counts_before.join(expired, list(PARTITION_COLUMNS), "left")
        .join(
            _count_rows_per_partition(raw, "rows_after"),
            list(PARTITION_COLUMNS),
            "left",
        )
        .join(
            mart_by_partition.agg(F.sum("readings_count").alias("mart_readings")),
            list(PARTITION_COLUMNS),
            "left",
        )
        .fillna({"expired": False, "rows_after": 0})
        .withColumn("age_days", datediff(lit(today), "date").cast("long"))
        .select(
            *PARTITION_COLUMNS,
            "age_days",
            "expired",
            "rows_before",
            "rows_after",
            "mart_readings",
        )
    )


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename misspelt cities to their configured names and return restated daily city metrics.

    Replaced and unmatched spellings are written to `city_spellings`.
    """
    raw, warehouse = _publish_history(spark, data_dir)
    configured_cities = read_table(spark, data_dir, "service_cities")
    counts_before = materialize(_count_rows_per_partition(raw, "rows"))
    matches = match_city_spellings(counts_before, configured_cities)
    matches = write_table(
        matches, new_scratch_location(spark, "output"), "city_spellings"
    )
    raw.rename_cities(matches.dropna())
    warehouse.refresh(raw)

    moved_rows = when(col("new_city").isNotNull(), col("rows")).otherwise(0)
    merge_stats = (
        counts_before.join(matches, "city", "left")
        .groupBy("date", coalesce("new_city", "city").alias("city"))
        .agg(F.sum(moved_rows).alias("moved_rows"), count("*").alias("spellings"))
    )
    return (
        warehouse.mart("city_comparison")
        .join(
            _count_rows_per_partition(raw, "readings"), list(PARTITION_COLUMNS), "left"
        )
        .join(merge_stats, list(PARTITION_COLUMNS), "left")
        .join(
            configured_cities.select("city", lit(True).alias("known")), "city", "left"
        )
        .fillna({"known": False})
        .select(
            *("city", "date", "known", "readings", "moved_rows", "spellings"),
            *("total_stations", "avg_availability_rate"),
        )
    )


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from historical readings and return each mart's control totals per city."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.build_from_table(get_table_location(data_dir, "station_readings"))
    return compute_control_totals(warehouse.mart, "city")


def bucket_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the cloud bucket and return mart metrics per city and date."""
    raw = RawFolder(
        spark, f"{new_scratch_location(spark, 'bucket')}/raw", EPOCH_READINGS_SCHEMA
    )
    raw.append(read_table(spark, data_dir, "bucket_readings"))
    warehouse = _create_scratch_warehouse(spark, CLOUD_CONVENTIONS)
    warehouse.build(raw.location, raw.schema)

    city_day_key = ["city", "date"]
    weekdays = (
        warehouse.mart("city_hourly_trends")
        .select(*city_day_key, "day_of_week")
        .distinct()
    )
    weekly_stations = warehouse.mart("weekly_trends").selectExpr(
        "city", "week_start", "active_stations AS week_stations"
    )
    latest_ingestions = (
        warehouse.mart("station_utilization")
        .groupBy(*city_day_key)
        .agg(F.max("latest_ingestion_timestamp").alias("latest_ingestion_timestamp"))
    )
    first_rated_ranks = (
        warehouse.mart("station_ranking")
        .filter(col("avg_availability_rate").isNotNull())
        .groupBy(*city_day_key)
        .agg(F.min("utilization_rank").alias("first_rated_rank"))
    )
    return (
        warehouse.mart("city_comparison")
        .withColumn("week_start", CLOUD_CONVENTIONS.week_start("date"))
        .join(weekdays, city_day_key, "left")
        .join(latest_ingestions, city_day_key, "left")
        .join(first_rated_ranks, city_day_key, "left")
        .join(weekly_stations, ["city", "week_start"])
        .select(
            *city_day_key,
            "total_stations",
            "avg_availability_rate",
            "day_of_week",
            "week_start",
            "week_stations",
            "latest_ingestion_timestamp",
            "first_rated_rank",
        )
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the seven days up to the last fetch into a new raw table and return its rows."""
    payloads = read_payloads(spark, data_dir)
    last_fetch_micros = payloads.agg(F.max(unix_micros("fetched_at"))).first()[0]
    if last_fetch_micros is None:
        raise ValueError("There are no payloads to backfill from")
    now = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=last_fetch_micros)
    raw = RawFolder(spark, new_scratch_location(spark, "raw"))
    manifest = backfill.backfill_history(
        payloads,
        read_listed_networks(spark, data_dir),
        read_major_cities(spark, data_dir),
        backfill.TimeGrid.resolve(now),
        raw,
    )
    log_manifest(manifest)
    return raw.read()


def backfill_from_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all known stations from the planner's fill factors and return the written rows."""
    raw = RawFolder(spark, new_scratch_location(spark, "raw"))
    profile = read_table(spark, data_dir, "fill_profiles")
    backfill.backfill_from_profile(read_readings(spark, data_dir), profile, raw)
    return raw.read().select(
        *STATION_KEY,
        "ingestion_timestamp",
        "free_bikes",
        "empty_slots",
        "slots",
        "timestamp",
        "date",
    )


def backfill_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the polls missing from the history into a new raw table and return its rows.

    Gaps with no usable preceding reading are written to `unfilled_gaps`.
    """
    raw = RawFolder(spark, new_scratch_location(spark, "raw"))
    major_cities = read_major_cities(spark, data_dir)
    report = backfill.backfill_poll_gaps(
        read_readings(spark, data_dir), major_cities, raw
    )
    log_manifest(report.manifest)
    write_table(report.unfilled, new_scratch_location(spark, "output"), "unfilled_gaps")
    return raw.read()


def _publish_history(spark: SparkSession, data_dir: str) -> tuple[RawFolder, Warehouse]:
    raw = create_scratch_raw_table(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.build(raw.location)
    return raw, warehouse


def _count_rows_per_partition(raw: RawFolder, count_col: str) -> DataFrame:
    return raw.read().groupBy(*PARTITION_COLUMNS).agg(count("*").alias(count_col))


def _get_city_metrics(warehouse: Warehouse, manifest: DataFrame) -> DataFrame:
    daily_cols = ["date", "total_stations", "avg_availability_rate"]
    utilization_by_city = warehouse.mart("station_utilization").groupBy("city")
    written_counts = manifest.groupBy("city").agg(
        F.sum("rows_written").alias("rows_written")
    )
    return (
        get_max_per_key(warehouse.mart("city_comparison"), ["city"], daily_cols)
        .withColumnRenamed("date", "latest_date")
        .join(
            utilization_by_city.agg(F.sum("readings_count").alias("readings")), "city"
        )
        .join(written_counts, "city", "left")
        .fillna({"rows_written": 0})
    )


def _create_scratch_warehouse(
    spark: SparkSession, conventions: MartConventions = LOCAL_CONVENTIONS
) -> Warehouse:
    name = f"spokelake_{uuid.uuid4().hex}"
    return Warehouse(spark, new_scratch_location(spark, "warehouse"), name, conventions)
