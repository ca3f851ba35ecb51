import pytest

from spokelake.sources.catalog import create_external_table
from spokelake.sources.raw_folder import PARTITION_COLUMNS, RawFolder
from tests.builders import at, list_data_files, reading, readings


def test_recreating_table_discovers_new_partitions_and_preserves_files(spark, tmp_path):
    raw_dir = tmp_path / "the team's raw folder"
    raw = RawFolder(spark, str(raw_dir))
    for day in range(3):
        files_before = list_data_files(raw_dir)
        create_external_table(
            spark, "growing", raw.location, raw.schema, PARTITION_COLUMNS
        )
        assert spark.table("growing").count() == day
        assert list_data_files(raw_dir) == files_before
        raw.append(readings(spark, reading(when=at(days=day), city="Port/Side ")))


def test_managed_table_is_not_replaced(spark, tmp_path):
    readings_df = readings(spark, reading())
    readings_df.write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        create_external_table(spark, "managed", str(tmp_path), readings_df.schema)
    assert spark.table("managed").count() == 1
