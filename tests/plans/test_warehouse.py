import pytest
from pyspark.sql.functions import lit, raise_error

from spokelake.marts import core
from spokelake.marts.definitions import MARTS
from spokelake.marts.staging import stage_readings
from spokelake.plans.warehouse import Warehouse
from spokelake.quality.not_null import not_null_checks, report_checks
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.tables import create_scratch_raw_table
from spokelake.sql_definitions import sql_definition
from tests.builders import at, list_data_files, reading, readings, collect_rows
from tests.comparison import assert_matches_sql, assert_same_rows


def test_build_publishes_staging_view_and_marts_and_rebuild_overwrites_them(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "rebuilt")
    warehouse.build(create_scratch_raw_table(spark, odd_dir).location)

    assert spark.catalog.getTable(warehouse.staging_view).tableType == "VIEW"
    other_session = spark.newSession()
    staging_df = other_session.table(warehouse.staging_view)
    assert_matches_sql(staging_df, sql_definition("stage_readings"), odd_dir)
    for mart in MARTS:
        assert_matches_sql(
            warehouse.mart(mart.name), sql_definition(mart.name), odd_dir
        )

    small_raw = RawFolder(spark, str(tmp_path / "raw"))
    small_raw.append(readings(spark, reading()))
    assert warehouse.build(small_raw.location).passed
    for mart in MARTS:
        assert collect_rows(warehouse.mart(mart.name), "city") == [("Alton",)]


def test_failed_rebuild_leaves_all_marts_unchanged(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "failing")
    raw = RawFolder(spark, str(tmp_path / "raw"))
    raw.append(readings(spark, reading(city=None)))
    assert warehouse.build(raw.location).failures["city"] == 1

    raw.append(readings(spark, reading(city="Bray")))
    original_fn = core.city_comparison
    error_col = raise_error(lit("disk full")).cast("long")
    monkeypatch.setattr(
        core, "city_comparison", lambda df: original_fn(df).withColumn("x", error_col)
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.build(raw.location)
    for mart in MARTS:
        assert collect_rows(warehouse.mart(mart.name), "city") == [(None,)]


def test_incremental_refresh_matches_rebuild_and_skips_unchanged_weeks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "refreshed")
    raw = RawFolder(spark, str(tmp_path / "raw"))

    def refresh_and_compare():
        report = warehouse.refresh(raw)
        staged_df = stage_readings(raw.read())
        assert report == report_checks(not_null_checks(staged_df))
        for mart in MARTS:
            assert_same_rows(
                warehouse.mart(mart.name), getattr(core, mart.name)(staged_df)
            )

    raw.append(readings(spark, reading(), reading(bikes=None, when=at(days=7))))
    warehouse.refresh(raw)
    other_week_files = {
        file
        for file in list_data_files(tmp_path / "warehouse")
        if "=2024-01-08" in str(file)
    }
    raw.append(readings(spark, reading("late", when=at(days=1), latitude=None)))
    refresh_and_compare()
    assert len(other_week_files) == 5 and other_week_files <= list_data_files(
        tmp_path / "warehouse"
    )

    raw.replace_batches(readings(spark, reading(timestamp="no hour at all")))
    refresh_and_compare()


def test_rejects_invalid_schema_name(spark, tmp_path):
    with pytest.raises(ValueError, match="schema name"):
        Warehouse(spark, str(tmp_path), "two words")
