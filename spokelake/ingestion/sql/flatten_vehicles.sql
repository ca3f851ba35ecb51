WITH entries AS (
    SELECT * EXCLUDE (document),
           generate_subscripts(document -> '$.network.vehicles[*]', 1) - 1 AS entry_no,
           unnest(document -> '$.network.vehicles[*]') AS entry
    FROM ${checked_payloads}
    WHERE reject_reason IS NULL
)
SELECT payload_id, entry_no, network_id, city, fetched_at,
       entry ->> 'id' AS vehicle_id,
       (entry ->> 'latitude')::DOUBLE AS latitude,
       (entry ->> 'longitude')::DOUBLE AS longitude,
       entry ->> 'timestamp' AS "timestamp",
       entry ->> 'kind' AS kind,
       nullif(json_normalize(entry -> 'extra')::VARCHAR, 'null') AS extra
FROM entries
