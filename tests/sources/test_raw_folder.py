import shutil
from datetime import date, timedelta

import pytest

from spokelake.schemas import RAW_READINGS_SCHEMA
from spokelake.sources.partitioned_table import StorageError
from spokelake.sources.raw_folder import RawFolder, build_write_manifest
from tests.builders import at, list_data_files, reading, readings, collect_rows, table
from tests.comparison import assert_same_rows
from tests.costs import measure_cost, generate_readings

TUESDAY = at(days=1)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def raw(spark, folder):
    return RawFolder(spark, str(folder))


def inject_overwrite_failure(patch, partition_dir):
    """Make the next overwrite fail after deleting a partition but before rewriting its files."""

    def failing_write(self, rows, mode):
        shutil.rmtree(partition_dir)
        raise KeyboardInterrupt

    patch.setattr(RawFolder, "_write", failing_write)


def test_append_writes_one_file_per_date_and_city_partition(spark, raw, folder):
    batch_df = readings(
        spark, reading("a"), reading("b"), reading(city="Bray"), reading(when=TUESDAY)
    )
    raw.append(batch_df)
    assert sorted(str(file.parent) for file in list_data_files(folder)) == [
        "date=2024-01-01/city=Alton",
        "date=2024-01-01/city=Bray",
        "date=2024-01-02/city=Alton",
    ]
    assert collect_rows(build_write_manifest(batch_df), "city", "rows_written") == [
        ("Alton", 1),
        ("Alton", 2),
        ("Bray", 1),
    ]


def test_city_partition_values_round_trip(spark, raw):
    cities = [
        "",
        " ",
        "007",
        "2024-01-01",
        "Köln",
        "Köln",
        "KÖLN ",
        "a/b=c",
        "5%2F",
        "[*?]",
    ]
    batch_df = readings(spark, *(reading(city=city) for city in cities))
    raw.append(batch_df)
    assert raw.read().schema.simpleString() == RAW_READINGS_SCHEMA.simpleString()
    assert_same_rows(raw.read(), batch_df)


def test_empty_batch_writes_nothing(spark, raw, folder):
    raw.append(readings(spark))
    raw.replace_batches(readings(spark))
    assert raw.compact().isEmpty() and raw.read().isEmpty()
    assert not folder.exists()


def test_failed_write_raises_storage_error(spark, tmp_path):
    (tmp_path / "file").touch()
    for location in (str(tmp_path / "file" / "raw"), "unknown-scheme://bucket/raw"):
        with pytest.raises(StorageError):
            RawFolder(spark, location).append(readings(spark, reading()))


def test_scan_prunes_partitions_by_date_and_city(spark, raw, folder):
    raw.append(
        readings(spark, reading("wanted"), reading(city="Bray"), reading(when=TUESDAY))
    )
    for file in list_data_files(folder):
        if str(file.parent) != "date=2024-01-01/city=Alton":
            (folder / file).write_text(
                "corrupted on purpose, so that reading it would fail"
            )
    cities_df = table(spark, "city string", [("Alton",), ("Nowhere",)])
    result_df = raw.scan(date(2023, 12, 1), date(2024, 1, 1), cities_df)
    assert collect_rows(result_df, "station_id") == [("wanted",)]


def test_partition_pruning_handles_ten_thousand_requested_partitions(
    spark, raw, folder
):
    raw.append(readings(spark, reading(city="7"), reading(city="Bray")))
    (pruned_file,) = (file for file in list_data_files(folder) if "Bray" in str(file))
    (folder / pruned_file).write_text(
        "corrupted on purpose, so that reading it would fail"
    )
    partitions_df = spark.range(10_000).selectExpr(
        "string(id) AS city", "DATE '2024-01-01' AS date"
    )
    assert collect_rows(raw.scan(cities=partitions_df), "city") == [("7",)]
    assert collect_rows(raw.read_partitions(partitions_df), "city") == [("7",)]
    assert collect_rows(raw.read().filter("city = '7'"), "city") == [("7",)]


def test_path_unsafe_city_names_support_append_replace_and_scan(spark, raw):
    cities = [None, "", "x" * 300, "é" * 126, "/" * 84, "/" * 83, "a\0b", "~sha256~"]
    batch_df = readings(
        spark, *(reading(city=c) for c in [*cities, "__HIVE_DEFAULT_PARTITION__"])
    )
    raw.append(batch_df)
    raw.replace_batches(batch_df)
    raw.register("unfit_cities")
    assert_same_rows(raw.read(), batch_df)
    assert_same_rows(spark.table("unfit_cities"), batch_df)
    assert_same_rows(raw.scan(cities=batch_df), batch_df.dropna(subset="city"))


def test_expired_partitions_are_excluded_from_reads_and_listed_as_retired(
    spark, raw, folder
):
    raw.append(
        readings(spark, reading("old"), reading("old"), reading("kept", when=TUESDAY))
    )
    files_before = list_data_files(folder)
    today = date(2024, 1, 1) + timedelta(days=14)
    assert raw.expire(None, today).isEmpty()
    assert collect_rows(raw.expire(14, today)) == [(date(2024, 1, 1), "Alton", 2)]
    assert raw.expire(14, today).isEmpty() and files_before <= list_data_files(folder)

    ((retired_file,),) = collect_rows(raw.retired_files(), "file")
    (folder / retired_file).write_text(
        "corrupted on purpose, so that reading it would fail"
    )
    raw.append(readings(spark, reading("late")))
    raw.register("expired")
    for df in (raw.read(), spark.table("expired")):
        assert collect_rows(df, "station_id") == [("kept",), ("late",)]


def test_retrying_interrupted_rename_does_not_lose_or_duplicate_rows(
    spark, raw, folder, monkeypatch
):
    rows_to_rename = [
        reading("b", city="ALTON "),
        reading("c", city="ALTON ", when=TUESDAY),
    ]
    raw.append(
        readings(spark, reading("a"), *rows_to_rename, reading("d", city="Bray"))
    )
    unaffected_files = {file for file in list_data_files(folder) if "Bray" in str(file)}
    renames_df = table(spark, "city string, new_city string", [("ALTON ", "Alton")])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_overwrite_failure(patch, folder / "date=2024-01-01" / "city=Alton")
        raw.rename_cities(renames_df)
    raw.rename_cities(renames_df)
    assert collect_rows(raw.read(), "city", "station_id") == [
        *zip(["Alton"] * 3, "abc"),
        ("Bray", "d"),
    ]
    assert unaffected_files <= list_data_files(folder)


def test_replace_batches_overwrites_only_matching_batches(spark, raw, folder):
    retained_rows = [reading(when=at(microseconds=1))] * 2 + [
        reading(city="Bray"),
        reading(when=TUESDAY),
    ]
    raw.append(
        readings(spark, reading("a"), reading("gone"), reading(city=""), *retained_rows)
    )
    other_day_files = {
        file for file in list_data_files(folder) if "date=2024-01-02" in str(file)
    }
    resent_rows = [reading("a", 9)] * 2 + [
        reading("z", city=""),
        reading(city="Bray", when=at(30)),
    ]

    for _ in range(2):
        raw.replace_batches(readings(spark, *resent_rows))
        assert_same_rows(raw.read(), readings(spark, *retained_rows, *resent_rows))
        assert other_day_files <= list_data_files(folder)


def test_new_batch_is_appended_without_rewriting_its_partition(spark, raw, folder):
    raw.append(readings(spark, reading()))
    files_before = list_data_files(folder)
    raw.replace_batches(readings(spark, reading(when=at(30))))
    assert files_before < list_data_files(folder)


def test_retrying_interrupted_replace_does_not_lose_rows(
    spark, raw, folder, monkeypatch
):
    raw.append(readings(spark, reading("old"), reading("other poll", when=at(30))))
    resent_df = readings(spark, reading("new"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_overwrite_failure(patch, folder / "date=2024-01-01")
        raw.replace_batches(resent_df)
    for read_fn in (raw.read, raw.fingerprints, lambda: raw.register("interrupted")):
        with pytest.raises(StorageError, match="unfinished"):
            read_fn()

    raw.replace_batches(resent_df)
    raw.append(readings(spark, reading("later", when=at(60))))
    raw.recover()
    assert collect_rows(raw.read(), "station_id") == [
        ("later",),
        ("new",),
        ("other poll",),
    ]


def test_recovery_ignores_partially_written_journal(spark, raw, folder):
    raw.append(readings(spark, reading("stored")))
    readings(spark, reading("partial")).write.parquet(
        str(folder / "_journal" / "unfinished")
    )
    raw.recover()
    assert collect_rows(raw.read(), "station_id") == [("stored",)]


def test_compaction_merges_files_and_drops_only_exact_duplicates(spark, raw, folder):
    cross_file_duplicate = reading(bikes=None)
    same_file_duplicate = reading(city="Cork")
    raw.append(
        readings(
            spark,
            cross_file_duplicate,
            reading(city="Bray"),
            same_file_duplicate,
            same_file_duplicate,
        )
    )
    raw.append(
        readings(
            spark, cross_file_duplicate, reading(bikes=3), reading(bikes=3, extra="{}")
        )
    )
    unaffected_files = {file for file in list_data_files(folder) if "Bray" in str(file)}

    assert collect_rows(raw.compact().drop("date")) == [
        ("Alton", 4, 3, 6, 2, 1),
        ("Bray", 1, 1, 5, 1, 1),
        ("Cork", 2, 1, 5, 1, 1),
    ]
    compacted_files = list_data_files(folder)
    assert unaffected_files <= compacted_files
    raw.compact()
    assert list_data_files(folder) == compacted_files


def test_compaction_can_be_limited_to_given_dates(spark, raw):
    raw.append(readings(spark, *[reading(), reading(when=TUESDAY)] * 2))
    raw.compact([TUESDAY.date()])
    assert collect_rows(raw.inventory(), "date", "rows") == [
        (date(2024, 1, 1), 2),
        (TUESDAY.date(), 1),
    ]


def test_retrying_interrupted_compaction_does_not_lose_rows(
    spark, raw, folder, monkeypatch
):
    raw.append(readings(spark, reading("a"), reading("a"), reading("b")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_overwrite_failure(patch, folder / "date=2024-01-01")
        raw.compact()
    raw.compact()
    assert collect_rows(raw.read(), "station_id") == [("a",), ("b",)]


def test_compaction_and_compressed_append_shuffle_fewer_bytes_than_plain_append(
    spark, raw
):
    readings_df = generate_readings(spark, stations=500, polls=48)
    baseline_bytes = measure_cost(spark, lambda: raw.append(readings_df)).shuffled_bytes
    assert (
        measure_cost(
            spark, lambda: raw.append(readings_df, compress=True)
        ).shuffled_bytes
        < baseline_bytes / 3
    )
    assert measure_cost(spark, raw.compact).shuffled_bytes < baseline_bytes
    assert collect_rows(raw.read()) == collect_rows(readings_df)


def test_compressed_append_preserves_edge_case_values(spark, raw):
    edge_case_rows = [
        reading(city=None, bikes=None, latitude=None, timestamp=None),
        reading(city="", name="two\nlines \N{BICYCLE}", bikes=2**63 - 1),
        reading(city="A/B", when=at(microseconds=1), longitude=float("inf")),
    ]
    raw.append(readings(spark, *edge_case_rows, *edge_case_rows), compress=True)
    assert collect_rows(raw.read()) == collect_rows(
        readings(spark, *edge_case_rows, *edge_case_rows)
    )


def test_compaction_deduplicates_signed_zeros_and_nans(spark, raw):
    latitudes = (0.0, -0.0, float("nan"), float("-nan"), None)
    raw.append(readings(spark, *(reading(latitude=latitude) for latitude in latitudes)))
    assert collect_rows(raw.compact(), "rows_before", "rows_after") == [(5, 3)]
