"""End-to-end CLI tests, using a directory of fake responses in place of the feed API."""

import json
from functools import partial
from os.path import relpath

import pytest

from spokelake import cli
from spokelake.sources.raw_folder import RawFolder
from tests.builders import (
    body,
    make_network_summary,
    reading,
    readings,
    collect_rows,
    table,
    write_legacy_file,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and expands `@name` to `--name <relpath>`."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def expand_token(token):
        return (
            [f"--{token[1:]}", relpath(tmp_path / token[1:])]
            if token[0] == "@"
            else [token]
        )

    return lambda command: cli.main(
        [arg for token in command.split() for arg in expand_token(token)]
    )


def test_pipeline_from_polling_to_validated_marts(spark, tmp_path, run):
    (tmp_path / "networks").mkdir()
    (tmp_path / "networks" / "net").write_text(body())
    raw = RawFolder(spark, str(tmp_path / "raw"))

    assert (
        run(f"poll --base-url {tmp_path.as_uri()} @payloads @checkpoint --networks net")
        == 0
    )
    follow_command = f"follow @payloads @raw @quarantine --checkpoint {tmp_path / 'other'} --networks net"
    assert run(follow_command) == 0
    assert (
        run(
            "backfill @payloads @raw --networks net --start 2024-01-01 --end 2024-01-02"
        )
        == 0
    )
    assert (
        run("run @payloads @raw @quarantine @warehouse --networks net --name commands")
        == 0
    )
    assert raw.read().count() == 1 + 48
    assert collect_rows(
        spark.table("commands_marts.station_ranking"), "reading_count"
    ) == [(1,), (48,)]


def test_run_with_poll_fails_during_outage_and_succeeds_after_recovery(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr(
        cli, "HttpTransport", partial(cli.HttpTransport, first_wait_s=0)
    )
    feed_args = f"{tmp_path.as_uri()} --networks net @payloads"
    run_command = f"run --poll {feed_args} @raw @quarantine @warehouse --name scheduled"
    assert run(f"poll --base-url {feed_args} @checkpoint") == 1
    assert run(run_command) == 1
    assert not (tmp_path / "raw").exists() and not (tmp_path / "warehouse").exists()

    (tmp_path / "networks").mkdir()
    (tmp_path / "networks" / "net").write_text(body())
    assert run(run_command) == 0
    assert collect_rows(spark.table("scheduled_marts.city_comparison"), "city") == [
        ("Alton",)
    ]


def test_normalizes_city_names_and_expires_old_partitions(spark, tmp_path, run):
    raw = RawFolder(spark, str(tmp_path / "raw"))
    raw.append(
        readings(spark, *(reading(city=c) for c in ("Köln", "KO\u0308LN\t", "Koln")))
    )
    table(spark, "city string", [("köln",), ("Köln",)]).write.parquet(
        str(tmp_path / "cities")
    )

    assert run("respell @raw @cities @warehouse --name respelt @output") == 0
    city_mappings = collect_rows(spark.read.parquet(str(tmp_path / "output")))
    assert city_mappings == [("KO\u0308LN\t", "Köln"), ("Koln", None)]
    assert (
        run("expire @raw --retention-days 1")
        == run("recover @raw")
        == run("retired @raw")
        == 0
    )
    assert raw.read().isEmpty()
    mart_df = spark.table("respelt_marts.station_utilization")
    assert collect_rows(mart_df, "city", "readings_count") == [("Koln", 1), ("Köln", 2)]


def test_migrates_and_compacts_legacy_files_then_builds_with_cloud_conventions(
    spark, tmp_path, run
):
    write_legacy_file(tmp_path / "legacy", [reading()] * 2)
    assert run("migrate @legacy @raw") == 0
    assert run("compact @raw --dates 2024-01-01 @output") == 0
    assert run("build @raw @warehouse --name migrated --cloud") == 0
    hourly_df = spark.table("migrated_marts.city_hourly_trends")
    assert collect_rows(hourly_df, "day_of_week", "total_free_bikes") == [(2, 5)]


def test_failed_checks_and_invalid_ranges_return_exit_code_one(spark, tmp_path, run):
    RawFolder(spark, str(tmp_path / "raw")).append(
        readings(spark, reading(latitude=None))
    )
    assert run("check @raw") == 1
    assert run("backfill @payloads @raw --step-minutes 0") == 1


def test_networks_command_lists_networks_and_fails_on_invalid_response(
    spark, tmp_path, run
):
    networks_file = tmp_path / "networks"
    networks_file.write_text("{}")
    assert run(f"networks --base-url {tmp_path.as_uri()} @output") == 1

    networks_file.write_text(json.dumps({"networks": [make_network_summary()]}))
    assert run(f"networks --base-url {tmp_path.as_uri()} @output") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "output")), "network_id") == [
        ("net",)
    ]


def test_query_command_runs_query_by_name(odd_dir, run, capsys):
    assert run(f"query weekly_trends --data {odd_dir}") == 0
    assert "week_start" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query unheard_of --data {odd_dir}")
