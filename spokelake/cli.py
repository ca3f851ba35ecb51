"""The command line. The exit status is 1 if a job or a data check fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from spokelake.ingestion.networks import (
    explode_catalog_entries,
    decode_catalogs,
    invalid_catalogs,
    networks_from_setting,
)
from spokelake.ingestion.quarantine import Quarantine
from spokelake.marts.conventions import CLOUD_CONVENTIONS, LOCAL_CONVENTIONS
from spokelake.marts.staging import stage_readings
from spokelake.models.default_profile import DEFAULT_MAJOR_CITIES
from spokelake.plans.backfill import TimeGrid, backfill_history
from spokelake.plans.ingest import ingest_payloads
from spokelake.plans.scheduled_run import (
    ServiceUnreachable,
    ingest_and_publish,
    poll_and_publish,
)
from spokelake.plans.warehouse import Warehouse
from spokelake.quality.not_null import not_null_checks, report_checks
from spokelake.query_index import get_all_queries
from spokelake.schemas import (
    EPOCH_READINGS_SCHEMA,
    PAYLOADS_SCHEMA,
    RAW_READINGS_SCHEMA,
    SERVICE_CITIES_SCHEMA,
)
from spokelake.scratch import materialize, scratch_scope
from spokelake.session import build_session, get_local_spark_conf
from spokelake.sources.feeds import fetch_catalog
from spokelake.sources.legacy import migrate_legacy_files
from spokelake.sources.partitioned_table import StorageError
from spokelake.sources.raw_folder import RawFolder, log_manifest
from spokelake.sources.spellings import match_city_spellings
from spokelake.sources.transports import HttpTransport
from spokelake.streaming.ingest import start_ingestion
from spokelake.streaming.micro_batches import read_parquet_stream
from spokelake.streaming.polling import start_polling

log = logging.getLogger("spokelake")

# A command returns False if it completed but the data failed validation.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        settings=get_local_spark_conf(args.cores) if args.cores else None
    )
    try:
        with scratch_scope():
            return 1 if args.command(spark, args) is False else 0
    except (PySparkException, ServiceUnreachable, StorageError, ValueError) as error:
        log.error("%s", error, exc_info=args.verbose)
        return 1


def _poll(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch the networks' live feeds and land the payloads. Fails if no feed could be fetched."""
    failures = []
    start_polling(
        spark,
        lambda: networks_from_setting(spark, args.networks),
        HttpTransport(args.base_url),
        args.payloads,
        args.checkpoint,
        args.every,
        on_poll=lambda poll: failures.append(poll.failed),
    ).awaitTermination()
    return not any(failures)


def _networks(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the networks that the service offers."""
    catalog = decode_catalogs(
        fetch_catalog(spark, HttpTransport(args.base_url), catalog_id=1)
    )
    if failure := invalid_catalogs(catalog).select("reject_reason").first():
        log.error("The directory of networks is unusable: %s", failure.reject_reason)
        return False
    _write_or_show(explode_catalog_entries(catalog), args.output)
    return True


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the stations of the landed payloads that the raw folder has not seen."""
    log_manifest(
        ingest_payloads(
            _read_payloads(spark, args), *_build_ingest_arguments(spark, args)
        )
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest only the payloads that landed since the checkpoint."""
    payload_stream = read_parquet_stream(spark, args.payloads, PAYLOADS_SCHEMA)
    ingest_args = _build_ingest_arguments(spark, args)
    start_ingestion(
        payload_stream, args.checkpoint, *ingest_args, every=args.every
    ).awaitTermination()


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild staging and the marts from the raw folder, and check them."""
    return _create_warehouse(spark, args).build(args.raw, args.raw_schema).passed


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the not-null checks on the raw folder."""
    raw_table = RawFolder(spark, args.raw, args.raw_schema)
    return report_checks(not_null_checks(stage_readings(raw_table.read()))).passed


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Poll the service, or take the landed payloads; then ingest, refresh the marts and check."""
    pipeline_args = (
        *_build_ingest_arguments(spark, args),
        _create_warehouse(spark, args),
    )
    if args.poll:
        transport = HttpTransport(args.poll)
        report = poll_and_publish(
            transport, args.payloads, datetime.now(UTC), *pipeline_args
        )
    else:
        report = ingest_and_publish(_read_payloads(spark, args), *pipeline_args)
    log_manifest(report.manifest)
    return report.checks.passed


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill a past time range with readings modelled on the newest payloads."""
    grid = TimeGrid.resolve(
        datetime.now(UTC), args.start, args.end, args.days_back, args.step
    )
    major_cities = spark.range(1).select(
        explode(lit(list(args.major_cities))).alias("city")
    )
    networks = networks_from_setting(spark, args.networks)
    raw_table = RawFolder(spark, args.raw)
    log_manifest(
        backfill_history(
            _read_payloads(spark, args), networks, major_cities, grid, raw_table
        )
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the raw folder's small files and drop rows that were stored twice."""
    _write_or_show(RawFolder(spark, args.raw).compact(args.dates), args.output)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish an interrupted rewrite of the raw folder."""
    RawFolder(spark, args.raw, args.raw_schema).recover()


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retire the raw folders that have reached the retention age, and list them."""
    today = args.today or datetime.now(UTC).date()
    _write_or_show(
        RawFolder(spark, args.raw).expire(args.retention_days, today), args.output
    )


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the raw folder's retired files, which are safe to delete."""
    _write_or_show(RawFolder(spark, args.raw).retired_files(), args.output)


def _respell(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Move misspelt cities to their configured names, restate the marts, and list the spellings."""
    configured_cities = spark.read.schema(SERVICE_CITIES_SCHEMA).parquet(args.cities)
    raw_table = RawFolder(spark, args.raw)
    raw_table.recover()
    matches = materialize(match_city_spellings(raw_table.read(), configured_cities))
    raw_table.rename_cities(matches.dropna())
    _write_or_show(matches, args.output)
    return _create_warehouse(spark, args).refresh(raw_table).passed


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the earlier loader's files into the raw folder."""
    migrate_legacy_files(args.legacy, RawFolder(spark, args.raw))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of input tables."""
    _write_or_show(get_all_queries()[args.query](spark, args.data), args.output)


def _read_payloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(PAYLOADS_SCHEMA).parquet(args.payloads)


def _build_ingest_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, RawFolder, Quarantine]:
    networks = networks_from_setting(spark, args.networks)
    return networks, RawFolder(spark, args.raw), Quarantine(spark, args.quarantine)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        args.name,
        CLOUD_CONVENTIONS if args.cloud else LOCAL_CONVENTIONS,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _minutes(value: str) -> timedelta:
    return timedelta(minutes=float(value))


_OPTIONS = {
    "query": dict(
        choices=sorted(get_all_queries()), metavar="query", help="one of: %(choices)s"
    ),
    "--base-url": dict(
        required=True, help="address of the feed service, without /networks"
    ),
    "--payloads": dict(required=True, help="folder of landed payloads"),
    "--raw": dict(required=True, help="raw folder, on local disk or in a bucket"),
    "--quarantine": dict(required=True, help="folder for rejected payloads"),
    "--warehouse": dict(required=True, help="folder for the mart tables"),
    "--checkpoint": dict(
        required=True, help="folder in which this stream keeps its progress"
    ),
    "--legacy": dict(required=True, help="folder of the earlier loader's files"),
    "--data": dict(required=True, help="folder of input tables"),
    "--output": dict(
        help="new folder for the whole result (default: show its first rows)"
    ),
    "--networks": dict(
        help="comma-separated network ids (default: twelve German networks)"
    ),
    "--name": dict(default="spokelake", help="prefix of the catalog schemas"),
    "--cloud": dict(action="store_true", help="Sunday is day 1 and begins the week"),
    "--epoch-nanos": dict(
        dest="raw_schema",
        action="store_const",
        const=EPOCH_READINGS_SCHEMA,
        default=RAW_READINGS_SCHEMA,
        help="ingestion times are stored as nanoseconds",
    ),
    "--poll": dict(
        metavar="BASE_URL", help="first poll this service, and ingest only that poll"
    ),
    "--cities": dict(required=True, help="table of the configured cities"),
    "--retention-days": dict(
        type=int, help="age at which a folder expires (default: never)"
    ),
    "--today": dict(
        type=date.fromisoformat, help="day to count ages from (default: UTC today)"
    ),
    "--every-minutes": dict(
        dest="every", type=_minutes, help="keep running (default: run once)"
    ),
    "--start": dict(
        type=datetime.fromisoformat, help="first instant; overrides --days-back"
    ),
    "--end": dict(type=datetime.fromisoformat, help="end, exclusive (default: now)"),
    "--days-back": dict(
        type=int, default=7, help="start at UTC midnight this many days ago"
    ),
    "--step-minutes": dict(
        dest="step", type=_minutes, default="30", help="time between readings"
    ),
    "--major-cities": dict(
        nargs="+", default=DEFAULT_MAJOR_CITIES, help="cities with fewer bikes"
    ),
    "--dates": dict(
        nargs="+", type=date.fromisoformat, help="dates to work on (default: all)"
    ),
}

_COMMANDS: dict[Command, str] = {
    _poll: "--base-url --payloads --checkpoint --networks --every-minutes",
    _networks: "--base-url --output",
    _ingest: "--payloads --raw --quarantine --networks",
    _follow: "--payloads --raw --quarantine --checkpoint --networks --every-minutes",
    _build: "--raw --warehouse --name --cloud --epoch-nanos",
    _check: "--raw --epoch-nanos",
    _run: "--payloads --raw --quarantine --warehouse --poll --networks --name --cloud",
    _backfill: (
        "--payloads --raw --networks --start --end --days-back --step-minutes --major-cities"
    ),
    _compact: "--raw --dates --output",
    _recover: "--raw --epoch-nanos",
    _expire: "--raw --retention-days --today --output",
    _retired: "--raw --output",
    _respell: "--raw --cities --warehouse --name --cloud --output",
    _migrate: "--legacy --raw",
    _query: "query --data --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokelake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="show the cause of a failure"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
