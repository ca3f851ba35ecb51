WITH polls AS ${poll_readings}, grid AS (
    SELECT city, station_id,
           unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min(polled_at)), max(polled_at),
                                  INTERVAL 30 MINUTE)) AS instant
    FROM polls
    GROUP BY city, station_id
)
SELECT grid.*, polled_at AS observed_at,
       CASE WHEN instant <= polled_at + INTERVAL 2 HOUR THEN free_bikes END AS free_bikes,
       CASE WHEN instant <= polled_at + INTERVAL 2 HOUR THEN empty_slots END AS empty_slots
FROM grid ASOF JOIN polls
    ON grid.city = polls.city AND grid.station_id = polls.station_id AND instant >= polled_at
