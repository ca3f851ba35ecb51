import json

from spokelake.ingestion import networks
from tests.builders import (
    at,
    make_network_summary,
    payload,
    payloads,
    collect_rows,
    table,
)


def make_catalogs(spark, *listings):
    """Build one decoded catalog per listing, newest first. A non-list is used as the raw body."""
    rows = [
        (
            catalog_id,
            at(-catalog_id),
            json.dumps({"networks": listing}) if isinstance(listing, list) else listing,
        )
        for catalog_id, listing in enumerate(listings)
    ]
    schema = "catalog_id long, fetched_at timestamp, body string"
    return networks.decode_catalogs(table(spark, schema, rows))


def test_network_setting_is_split_trimmed_and_matched_exactly(spark):
    configured_df = networks.networks_from_setting(spark, " a ,\tb,,a, ,C")
    payloads_df = payloads(
        spark, *(payload(n, None, network=name) for n, name in enumerate("aabc"))
    )
    assert collect_rows(configured_df) == [("C",), ("a",), ("b",)]
    assert collect_rows(
        networks.select_networks(payloads_df, configured_df), "payload_id"
    ) == [(0,), (1,), (2,)]


def test_empty_setting_falls_back_to_default_networks(spark):
    assert networks.networks_from_setting(spark, "").count() == 12


def test_one_bad_entry_invalidates_its_catalog(spark):
    valid_entries = [make_network_summary(), make_network_summary(company=["A", "B"])]
    decoded_df = make_catalogs(
        spark,
        valid_entries,
        [*valid_entries, make_network_summary(href=5)],
        "{",
        None,
        [],
    )
    assert collect_rows(
        networks.explode_catalog_entries(decoded_df),
        "catalog_id",
        "entry_no",
        "company",
    ) == [
        (0, 0, ["Wheels Ltd"]),
        (0, 1, ["A", "B"]),
    ]
    assert collect_rows(
        networks.invalid_catalogs(decoded_df), "catalog_id", "reject_reason"
    ) == [
        (1, "schema"),
        (2, "json"),
        (3, "fetch"),
    ]


def test_directory_joins_catalog_configured_and_polled_networks(spark):
    decoded_df = make_catalogs(
        spark, [make_network_summary(name="New")], [make_network_summary(name="Old")]
    )
    directory_df = networks.network_directory(
        networks.explode_catalog_entries(decoded_df),
        networks.networks_from_setting(spark, "wanted"),
        payloads(spark, payload(1, None, network="polled")),
    )
    assert collect_rows(directory_df.drop("city", "country")) == [
        ("net", "New", at(-1), at(0), 2, False, 0),
        ("polled", None, None, None, 0, False, 1),
        ("wanted", None, None, None, 0, True, 0),
    ]
