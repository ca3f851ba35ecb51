SELECT * EXCLUDE (network_id, reject_reason, extra)
FROM ${station_entries}
WHERE reject_reason IS NULL
