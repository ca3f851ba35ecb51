"""Feed fetching tests using recorded responses, stubs and local files. All URLs are fake."""

import http.client
import urllib.error
import urllib.request

import pytest

from spokelake.schemas import PAYLOADS_SCHEMA, REPLIES_SCHEMA
from spokelake.sources.feeds import fetch, poll_networks
from spokelake.sources.transports import (
    HttpTransport,
    RecordedTransport,
    HttpResponse,
    http_get,
)
from spokelake.streaming.queries import poll_live_feeds
from tests.builders import at, make_df, collect_rows, table
from tests.odd_tables import write_tables

REQUEST_SCHEMA = "request_id long, network_id string"


def make_recorded_replies(spark, responses_by_request):
    reply_rows = [
        dict(
            zip(
                REPLIES_SCHEMA.names,
                (request_id, attempt, f"n{request_id}", at(attempt), *response),
            )
        )
        for request_id, responses in enumerate(responses_by_request)
        for attempt, response in enumerate(responses, 1)
    ]
    return make_df(spark, reply_rows, REPLIES_SCHEMA)


def test_retries_only_connection_failures_up_to_three_attempts(spark):
    success = HttpResponse("response", 200, "document")
    timeout = HttpResponse("timeout")
    responses_by_request = [
        [success, timeout],
        [timeout, HttpResponse("connection_error"), success],
        [timeout, timeout, timeout, success],
        [HttpResponse("response", 503, "try later"), success],
        [HttpResponse("redirect_loop"), success],
        [timeout],
    ]
    requests_df = table(
        spark, REQUEST_SCHEMA, [(i, "net") for i in range(len(responses_by_request))]
    )
    fetched_df = fetch(
        requests_df,
        RecordedTransport(make_recorded_replies(spark, responses_by_request)),
    )
    assert collect_rows(fetched_df.drop("network_id")) == [
        (0, 1, at(1), "document", None),
        (1, 3, at(3), "document", None),
        (2, 3, at(3), None, "timeout"),
        (3, 1, at(1), None, "http_503"),
        (4, 1, at(1), None, "redirect_loop"),
        (5, 3, None, None, "connection_error"),
    ]


def test_repeated_actions_do_not_resend_http_requests(spark, tmp_path):
    call_log = tmp_path / "calls"

    def fake_get(url, timeout_s):
        with call_log.open("a") as log_file:
            log_file.write(f"{url} {timeout_s}\n")
        return (
            HttpResponse("timeout")
            if url.endswith("down")
            else HttpResponse("response", 200, url)
        )

    transport = HttpTransport(
        "https://feeds.example/v2/", 2, first_wait_s=0, get=fake_get
    )
    fetched_df = fetch(
        table(spark, REQUEST_SCHEMA, [(1, "a/b"), (2, "down")]), transport
    )
    for _ in range(2):
        assert collect_rows(fetched_df, "attempts", "body", "fetch_error") == [
            (1, "https://feeds.example/v2/networks/a%2Fb", None),
            (3, None, "timeout"),
        ]
    assert [line.split()[1] for line in call_log.read_text().splitlines()] == ["10"] * 4


def test_retry_backoff_is_exponential_and_capped():
    delays = [
        HttpTransport("https://feeds.example").wait_s(attempt)
        for attempt in range(1, 7)
    ]
    assert delays == [0, 2, 4, 8, 10, 10]


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            urllib.error.HTTPError("", 404, "Not Found", {}, None),
            HttpResponse("response", 404),
        ),
        (urllib.error.URLError(TimeoutError()), HttpResponse("timeout")),
        (TimeoutError(), HttpResponse("timeout")),
        (
            urllib.error.URLError(ConnectionRefusedError()),
            HttpResponse("connection_error"),
        ),
        (http.client.RemoteDisconnected(), HttpResponse("connection_error")),
        (http.client.IncompleteRead(b""), HttpResponse("protocol_error")),
    ],
)
def test_http_get_maps_exceptions_to_responses(monkeypatch, error, reply):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("https://feeds.example", 1) == reply


def test_each_poll_writes_one_payload_per_network_with_increasing_ids(spark, tmp_path):
    def fake_get(url, timeout_s):
        return (
            HttpResponse("response", 200, "{}")
            if url.endswith("n0")
            else HttpResponse("connection_error")
        )

    transport = HttpTransport("https://feeds.example", 1, first_wait_s=0, get=fake_get)
    networks_df = table(spark, "network_id string", [("n0",), ("n0",), ("silent",)])
    for minute in (30, 60):
        assert not poll_networks(
            networks_df, transport, str(tmp_path), at(minute)
        ).failed

    payload_rows = collect_rows(
        spark.read.schema(PAYLOADS_SCHEMA).parquet(str(tmp_path))
    )
    assert len({payload_id for payload_id, *_ in payload_rows}) == 4
    for poll_rows in (payload_rows[:2], payload_rows[2:]):
        assert sorted(
            (network_id, body, error) for _, network_id, _, body, error in poll_rows
        ) == [
            ("n0", "{}", None),
            ("silent", None, "connection_error"),
        ]


def test_replay_polls_each_recorded_half_hour_plus_one_extra(spark, tmp_path):
    attempts = [
        (1, 1, "a", at(1)),
        (2, 1, "a", at(29)),
        (3, 1, "other", at(95)),
        (4, 2, "b", at(2)),
    ]
    reply_rows = [
        dict(zip(REPLIES_SCHEMA.names, (*row, "response", 200, f"body {row[0]}")))
        for row in attempts
    ]
    network_lists = [{"list_id": 1, "network_ids": "a, b,a"}]
    write_tables(tmp_path, {"feed_replies": reply_rows, "network_lists": network_lists})
    assert collect_rows(poll_live_feeds(spark, str(tmp_path))) == [
        (at(0), "a", 2, 1, at(29), "body 2", None, False),
        (at(0), "b", 4, 2, at(2), "body 4", None, False),
        *(
            (
                at(minute),
                network_id,
                None,
                3,
                at(minute),
                None,
                "connection_error",
                True,
            )
            for minute in (90, 120)
            for network_id in "ab"
        ),
    ]
