-- Each payload with its body as JSON, where that was fetched and parses.
SELECT payload_id, network_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       fetch_error IS NULL AND body IS NOT NULL AS fetched,
       CASE WHEN fetch_error IS NULL THEN ${json_document} END AS document
FROM feed_payloads
