"""Check that a scheduled run does not reprocess unrelated polls or unchanged partitions."""

from pyspark.sql.functions import col, lit

from spokelake.schemas import REPLIES_SCHEMA
from spokelake.sources.raw_folder import RawFolder
from spokelake.sources.transports import RecordedTransport
from tests.builders import MONDAY, at, reading, readings, collect_rows, table
from tests.costs import measure_cost


def test_poll_does_not_shuffle_replies_from_other_polls(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reply_cols = [lit(value) for value in (1, "net", MONDAY, "response", 200)]
    replies_df = session.range(5000).select("id", *reply_cols, col("id").cast("string"))
    transport = RecordedTransport(replies_df.toDF(*REPLIES_SCHEMA.names))
    requests_df = table(
        session, "request_id long, network_id string", [(7, "net"), (None, "new")]
    )

    def poll():
        assert collect_rows(transport.send(requests_df, 1), "body") == [(None,), ("7",)]

    assert measure_cost(session, poll).shuffled_rows < 100


def test_partitions_are_recovered_only_when_partition_list_changes(
    spark, tmp_path, monkeypatch
):
    raw = RawFolder(spark, str(tmp_path / "raw"))
    recover_calls = []
    original_recover = spark.catalog.recoverPartitions
    monkeypatch.setattr(
        spark.catalog,
        "recoverPartitions",
        lambda name: recover_calls.append(original_recover(name)),
    )

    def append_and_register(row):
        raw.append(readings(spark, row))
        raw.register("polled_again")
        return spark.table("polled_again").count(), len(recover_calls)

    assert append_and_register(reading()) == (1, 1)
    assert append_and_register(reading(when=at(30))) == (2, 1)
    assert append_and_register(reading(city="Bray")) == (3, 2)


def test_file_listing_does_not_launch_one_task_per_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1")
    num_cores = spark.sparkContext.defaultParallelism
    raw = RawFolder(session, str(tmp_path / "raw"))
    raw.append(
        readings(session, *(reading(city=f"City {i}") for i in range(3 * num_cores)))
    )
    assert measure_cost(session, raw.fingerprints).tasks <= num_cores
    assert (
        session.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
        == "10000"
    )
