-- The last usable reading per station and half-hour.
SELECT city, station_id, time_bucket(INTERVAL 30 MINUTE, polled_at) AS slot_start, free_bikes
FROM ${poll_readings}
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY city, station_id, slot_start)
