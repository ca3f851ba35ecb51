WITH documents AS MATERIALIZED (
    SELECT record_id, 'flat' AS record, ${json_document} AS object
    FROM (SELECT record_id, line AS body FROM flat_records)
), faults AS (
    SELECT record_id,
           arg_min(if(json_type(object) = 'OBJECT', field, 'line'), field_no) AS bad_field
    FROM documents JOIN ${feed_fields} AS fields USING (record)
    WHERE NOT ${field_is_sound}
    GROUP BY record_id
), checked AS (
    SELECT record_id, bad_field, CASE WHEN bad_field IS NULL THEN object END AS good
    FROM documents LEFT JOIN faults USING (record_id)
)
SELECT record_id, bad_field,
       coalesce(good ->> 'id', good ->> 'station_id') AS station_id,
       good ->> 'name' AS name,
       (good ->> 'latitude')::DOUBLE AS latitude,
       (good ->> 'longitude')::DOUBLE AS longitude,
       (good -> 'free_bikes')::BIGINT AS free_bikes,
       (good -> 'empty_slots')::BIGINT AS empty_slots,
       (good -> 'slots')::BIGINT AS slots,
       good ->> 'timestamp' AS "timestamp",
       (SELECT ${parsed_time} FROM (SELECT good ->> 'ingestion_timestamp' AS "timestamp"))
           AS ingestion_timestamp,
       good ->> 'city' AS city
FROM checked
