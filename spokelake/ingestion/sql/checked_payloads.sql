-- Each payload's document with the reason for rejecting it, if any.
SELECT payload_id, network_id, fetched_at, document,
       document ->> '$.network.location.city' AS city,
       CASE WHEN NOT fetched THEN 'fetch'
            WHEN document IS NULL THEN 'json'
            WHEN 'network' IN parts THEN 'network'
            WHEN 'station' IN parts THEN 'station'
            WHEN 'vehicle' IN parts THEN 'vehicle' END AS reject_reason
FROM ${payload_documents} AS payloads
LEFT JOIN (SELECT payload_id, list(part) AS parts FROM ${payload_faults} GROUP BY ALL) AS faults
    USING (payload_id)
