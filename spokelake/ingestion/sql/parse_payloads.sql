WITH accepted AS (
    SELECT payload_id, document -> 'network' AS network
    FROM ${checked_payloads}
    WHERE reject_reason IS NULL
)
SELECT payload_id, network ->> 'id' AS id, summary.*,
       json_array_length(network, '$.stations')::BIGINT AS station_count,
       (SELECT coalesce(sum(free_bikes), 0)::BIGINT FROM ${normalize_stations} AS stations
        WHERE stations.payload_id = accepted.payload_id) AS total_free_bikes,
       CASE WHEN json_type(network, '$.vehicles') = 'ARRAY'
            THEN json_array_length(network, '$.vehicles')::BIGINT END AS vehicle_count
FROM accepted, LATERAL ${summary_fields} AS summary
