from spokelake.sources.legacy import migrate_legacy_files
from spokelake.sources.raw_folder import RawFolder
from tests.builders import at, reading, readings, write_legacy_file
from tests.comparison import assert_same_rows


def test_mixed_schema_migration_is_lossless_and_leaves_source_files_unchanged(
    spark, tmp_path
):
    legacy_dir = tmp_path / "legacy"
    raw = RawFolder(spark, str(tmp_path / "raw"))
    rows_by_file = [
        [reading(slots=9, extra="{}", when=at(microseconds=7)), reading(slots=9)],
        [reading(city="Port/Side")] * 2,
        [reading(city="Bray", slots=9), reading(city="Bray", bikes=None)],
    ]
    for rows in rows_by_file:
        write_legacy_file(legacy_dir, rows)
    contents_before = {
        path: path.read_bytes() for path in legacy_dir.rglob("*.parquet")
    }

    for _ in range(2):
        migrate_legacy_files(str(legacy_dir), raw)
        assert_same_rows(
            raw.read(), readings(spark, *(row for rows in rows_by_file for row in rows))
        )
    assert {
        path: path.read_bytes() for path in legacy_dir.rglob("*") if path.is_file()
    } == contents_before
