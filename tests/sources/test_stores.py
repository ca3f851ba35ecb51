from pyspark.sql.functions import unix_micros

from spokelake.sources.stores import combine_stores, reconcile_stores
from tests.builders import at, reading, readings, collect_rows


def make_bucket_readings(spark, *rows):
    epoch_nanos = unix_micros("ingestion_timestamp") * 1000 + 999
    return readings(spark, *rows).withColumn("ingestion_timestamp", epoch_nanos)


def test_local_store_takes_precedence_for_polls_in_both_stores(spark):
    local_df = readings(spark, reading("a"), reading("a"))
    bucket_df = make_bucket_readings(
        spark, reading("only there"), reading("b", when=at(30))
    )
    combined_df = combine_stores(local_df, bucket_df)
    assert collect_rows(combined_df, "station_id", "store") == [("a", "local")] * 2 + [
        ("b", "bucket")
    ]


def test_reconciliation_matches_duplicate_rows_one_to_one(spark):
    shared_row = reading(city="Bray", bikes=None)
    local_df = readings(
        spark,
        reading("a"),
        reading("a"),
        reading("b"),
        shared_row,
        reading(city="Cork"),
    )
    bucket_df = make_bucket_readings(
        spark, reading("a"), reading("b", extra="{}"), shared_row
    )
    assert collect_rows(reconcile_stores(local_df, bucket_df).drop("date")) == [
        ("Alton", 3, 2, 1, 2, 1, False),
        ("Bray", 1, 1, 1, 0, 0, True),
        ("Cork", 1, 0, 0, 1, 0, False),
    ]
