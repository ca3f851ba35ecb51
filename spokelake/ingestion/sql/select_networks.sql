SELECT payload_id, network_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM feed_payloads
WHERE network_id IN ${listed_networks}
