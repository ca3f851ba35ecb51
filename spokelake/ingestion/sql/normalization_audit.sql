WITH entries AS (
    SELECT network_id, fetched_at::DATE AS date,
           unnest(document -> '$.network.stations[*]') AS entry
    FROM ${checked_payloads}
    WHERE reject_reason IS NULL
), repaired AS (
    SELECT *, entry ->> 'timestamp' AS sent_time,
           regexp_replace(sent_time, '(?s)(\+.*)Z$', '\1') AS "timestamp",
           CASE coalesce(json_type(entry, '$.extra.slots'), 'NULL')
               WHEN 'NULL' THEN false
               WHEN 'VARCHAR' THEN regexp_full_match(entry ->> '$.extra.slots', '\s*[+-]?[0-9]+\s*')
               ELSE true END AS declares_capacity
    FROM entries
)
SELECT network_id, date,
       count(*) AS entries,
       count(*) - count(entry ->> 'empty_slots') AS defaulted_docks,
       count(*) FILTER (NOT declares_capacity) AS derived_capacities,
       count(*) FILTER ("timestamp" <> sent_time) AS repaired_times,
       count(*) - count(${parsed_time}) AS unusable_times,
       count(*) - count(entry ->> 'extra') AS without_extra
FROM repaired
GROUP BY ALL
