WITH polls AS (
    SELECT city, station_id, ingestion_timestamp AS polled_at, name, latitude, longitude, slots
    FROM ${raw_readings}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND slots IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, station_id, ingestion_timestamp
                               ORDER BY name DESC, latitude DESC, longitude DESC, slots DESC) = 1
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY city, station_id ORDER BY polled_at)
           - row_number() OVER (PARTITION BY city, station_id, name, latitude, longitude, slots
                                ORDER BY polled_at) AS run
    FROM polls
)
SELECT city, station_id, row_number() OVER history AS version, name, latitude, longitude, slots,
       min(polled_at) AS valid_from, lead(min(polled_at)) OVER history AS valid_to,
       count(*) AS readings
FROM numbered
GROUP BY city, station_id, name, latitude, longitude, slots, run
WINDOW history AS (PARTITION BY city, station_id ORDER BY min(polled_at))
