SELECT city, station_id, name, free_bikes, empty_slots, slots,
       min(ingestion_timestamp) OVER station AS first_seen,
       ingestion_timestamp AS last_seen,
       count(*) OVER station AS readings
FROM ${raw_readings}
WINDOW station AS (PARTITION BY city, station_id)
QUALIFY row_number() OVER (
    station ORDER BY ingestion_timestamp DESC, free_bikes DESC NULLS LAST,
                     empty_slots DESC NULLS LAST, slots DESC NULLS LAST, name DESC
) = 1
