from pyspark.sql.functions import spark_partition_id

from spokelake.operators.joins import salted_join
from tests.builders import collect_rows, table


def test_salted_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = table(
        session,
        "key string, a long",
        [("hot", 1), ("hot", 1), ("cold", 2), ("left", 3)],
    )
    hot_key_rows = [("hot", i) for i in range(100)]
    right_df = table(
        session, "key string, b long", [*hot_key_rows, ("cold", None), (None, 0)]
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_slice=5)

    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 4
    )
