-- The id of the last accepted payload of each fetch.
SELECT max(payload_id)
FROM ${checked_payloads}
WHERE reject_reason IS NULL
GROUP BY network_id, fetched_at
