WITH marked AS (
    SELECT *,
           (state = lag(state) OVER history
            AND polled_at <= lag(polled_at) OVER history + INTERVAL 45 MINUTE) IS NOT TRUE
               AS starts,
           lead(polled_at) OVER history AS next_at
    FROM ${poll_readings}
    WINDOW history AS (PARTITION BY city, station_id ORDER BY polled_at)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY city, station_id ORDER BY polled_at) AS spell
    FROM marked
)
SELECT city, station_id, min(polled_at) AS started_at, state, max(polled_at) AS last_seen_at,
       last(CASE WHEN next_at <= polled_at + INTERVAL 45 MINUTE THEN next_at END
            ORDER BY polled_at) AS ended_at,
       count(*) AS readings
FROM numbered
WHERE state IN ('empty', 'full')
GROUP BY city, station_id, spell, state
