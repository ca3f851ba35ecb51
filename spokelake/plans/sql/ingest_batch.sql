SELECT * EXCLUDE (payload_id, entry_no, network_id, reject_reason)
FROM ${station_entries}
WHERE reject_reason IS NULL AND network_id IN ${listed_networks}
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY city, ingestion_timestamp)
