WITH faults AS (
    SELECT payload_id, entry_no, arg_min(bad_field, field_no) AS bad_field
    FROM ${payload_faults}
    WHERE part = 'station'
    GROUP BY ALL
)
SELECT payload_id, entry_no, bad_field, city, ingestion_timestamp,
       CASE WHEN bad_field IS NULL THEN station_id END AS station_id,
       CASE WHEN bad_field IS NULL THEN free_bikes END AS free_bikes,
       CASE WHEN bad_field IS NULL THEN empty_slots END AS empty_slots,
       CASE WHEN bad_field IS NULL THEN slots END AS slots
FROM ${station_entries} AS entries LEFT JOIN faults USING (payload_id, entry_no)
WHERE reject_reason IN ('station', 'vehicle')
