WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY city, station_id ORDER BY polled_at)
           - row_number() OVER (PARTITION BY city, station_id, free_bikes, empty_slots
                                ORDER BY polled_at) AS run,
           polled_at = max(polled_at) OVER (PARTITION BY city, station_id) AS is_last
    FROM ${poll_readings}
)
SELECT city, station_id, min(polled_at) AS stuck_from, max(polled_at) AS stuck_to,
       count(*) AS readings, free_bikes, empty_slots, bool_or(is_last) AS ongoing
FROM numbered
GROUP BY city, station_id, free_bikes, empty_slots, run
HAVING readings >= 10 AND stuck_to >= stuck_from + INTERVAL 24 HOUR
