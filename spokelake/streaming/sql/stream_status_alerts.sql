WITH run_starts AS (
    SELECT *
    FROM ${poll_readings}
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY city, station_id ORDER BY polled_at)
)
SELECT city, station_id, polled_at AS changed_at, lag(state) OVER history AS old_state,
       state AS new_state, lag(polled_at) OVER history AS old_since
FROM run_starts
WINDOW history AS (PARTITION BY city, station_id ORDER BY polled_at)
QUALIFY old_state IS NOT NULL
