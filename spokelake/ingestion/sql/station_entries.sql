-- Every station entry of every parsed payload as a raw row. Values of broken entries mean nothing.
WITH entries AS (
    SELECT * EXCLUDE (document),
           generate_subscripts(document -> '$.network.stations[*]', 1) - 1 AS entry_no,
           unnest(document -> '$.network.stations[*]') AS entry
    FROM ${checked_payloads}
), converted AS (
    SELECT *,
           [coalesce(try_cast(item AS BIGINT), try_cast(json_extract_string(item, '$') AS BIGINT))
            FOR item IN json_extract(entry, ['free_bikes', 'empty_slots'])] AS counts,
           [if(json_type(item) = 'VARCHAR', item, to_json(try_cast(item AS BIGINT)))
            FOR item IN json_extract((entry -> 'extra'),
                                     ['renting', 'returning', 'last_updated', 'ebikes', 'slots'])
           ] AS mixed
    FROM entries
)
SELECT payload_id, entry_no, network_id, reject_reason,
       entry ->> 'id' AS station_id,
       entry ->> 'name' AS name,
       try_cast(entry ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(entry ->> 'longitude' AS DOUBLE) AS longitude,
       counts[1] AS free_bikes,
       coalesce(counts[2], 0) AS empty_slots,
       coalesce(try_cast(regexp_extract(mixed[5] ->> '$', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT),
                free_bikes + empty_slots) AS slots,
       CASE WHEN json_type(entry, '$.extra') = 'OBJECT' THEN json_object(
           'uid', entry ->> '$.extra.uid',
           'renting', mixed[1],
           'returning', mixed[2],
           'last_updated', mixed[3],
           'has_ebikes', (entry ->> '$.extra.has_ebikes') IN ('true', '1', '1.0'),
           'ebikes', mixed[4],
           'payment', (entry -> '$.extra.payment'),
           'payment_terminal', (coalesce(entry -> '$.extra."payment-terminal"',
                                         entry -> '$.extra.payment_terminal') ->> '$')
                               IN ('true', '1', '1.0'),
           'slots', mixed[5],
           'rental_uris', json_normalize(entry -> '$.extra.rental_uris')::JSON
       )::VARCHAR END AS extra,
       regexp_replace(entry ->> 'timestamp', '(?s)(\+.*)Z$', '\1') AS "timestamp",
       fetched_at AS ingestion_timestamp,
       city,
       fetched_at::DATE AS date
FROM converted
