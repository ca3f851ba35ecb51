"""Network catalogs, user network lists and the combined network directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
)

from spokelake.functions.json_types import decode_document
from spokelake.ingestion.feed_schema import CATALOG
from spokelake.ingestion.payloads import summary_columns
from spokelake.operators.rows import with_column_no_pushdown

# Feed ids of the twelve German networks that are ingested when no list is given.
DEFAULT_NETWORKS = (
    "callabike-frankfurt",
    "visa-frankfurt",
    "callabike-koln",
    "kvb-rad-koln",
    "nextbike-dusseldorf",
    "stadtrad-hamburg-db",
    "callabike-munchen",
    "stadtrad-stuttgart",
    "mobibike-dresden",
    "nextbike-leipzig",
    "callabike-berlin",
    "mvg-meinrad-nextbike-mainz",
)


def parse_network_lists(network_lists: DataFrame) -> DataFrame:
    """Split the comma-separated `network_ids` into distinct, trimmed `network_id` values."""
    exploded = network_lists.select(explode(split("network_ids", ",")).alias("piece"))
    trimmed = exploded.select(
        regexp_replace("piece", r"(?U)^\s+|\s+\z", "").alias("network_id")
    )
    return trimmed.filter(col("network_id") != "").distinct()


def networks_from_setting(spark: SparkSession, setting: str | None = None) -> DataFrame:
    """Parse network ids from a comma-separated setting, using the defaults if it is empty."""
    network_ids = lit(setting or ",".join(DEFAULT_NETWORKS))
    return parse_network_lists(spark.range(1).select(network_ids.alias("network_ids")))


def select_networks(payloads: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the payloads, valid or not, whose `network_id` has an exact match in `networks`."""
    return payloads.join(networks, "network_id", "left_semi").select(*payloads.columns)


def decode_catalogs(catalogs: DataFrame) -> DataFrame:
    """Add the typed `networks` and a `reject_reason`: `fetch`, `json`, `schema` or null.

    A single invalid entry invalidates the whole catalog.
    """
    reject_reason = (
        when(col("body").isNull(), "fetch")
        .when(~col("document.is_json"), "json")
        .when(col("document.value").isNull(), "schema")
    )
    document = decode_document(col("body"), CATALOG.sound)
    return with_column_no_pushdown(catalogs, "document", document).select(
        *catalogs.columns,
        "document.value.networks",
        reject_reason.alias("reject_reason"),
    )


def explode_catalog_entries(decoded: DataFrame) -> DataFrame:
    """Return one row per network entry of each valid catalog."""
    entries = decoded.select("*", posexplode("networks").alias("entry_no", "network"))
    return entries.select(
        "catalog_id",
        col("entry_no").cast("long"),
        "fetched_at",
        col("network.id").alias("network_id"),
        *summary_columns(col("network")),
    )


def invalid_catalogs(decoded: DataFrame) -> DataFrame:
    """Return the rejected catalog fetches with their body and rejection reason."""
    return decoded.filter(col("reject_reason").isNotNull()).drop("networks")


def network_directory(
    entries: DataFrame, listed_networks: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return one record per network that appears in a catalog, a user's list or a payload.

    Name and location come from the latest catalog entry, and are null if there is none.
    """
    latest_entry = F.max(
        struct("fetched_at", "catalog_id", "entry_no", "name", "city", "country")
    )
    catalog_summary = entries.groupBy("network_id").agg(
        latest_entry.alias("newest"),
        F.min("fetched_at").alias("first_seen"),
        count_distinct("name").alias("names_seen"),
    )
    payload_counts = payloads.groupBy("network_id").agg(count("*").alias("payloads"))
    return (
        catalog_summary.join(
            listed_networks.withColumn("listed", lit(True)), "network_id", "full"
        )
        .join(payload_counts, "network_id", "full")
        .fillna({"names_seen": 0, "listed": False, "payloads": 0})
        .select(
            "network_id",
            "newest.name",
            "newest.city",
            "newest.country",
            "first_seen",
            col("newest.fetched_at").alias("last_seen"),
            "names_seen",
            "listed",
            "payloads",
        )
    )
