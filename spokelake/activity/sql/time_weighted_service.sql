WITH holds AS (
    SELECT *, least(lead(polled_at) OVER (PARTITION BY city, station_id ORDER BY polled_at),
                    polled_at + INTERVAL 45 MINUTE) AS held_until
    FROM ${poll_readings}
), pieces AS (
    SELECT *, epoch_us(least(held_until, date + 1)) - epoch_us(greatest(polled_at, date)) AS held
    FROM (SELECT *, unnest([polled_at::DATE, polled_at::DATE + 1]) AS date FROM holds)
)
SELECT city, station_id, date,
       sum(held) / 1e6 AS covered_seconds,
       sum(if(free_bikes = 0, held, 0)) / 1e6 AS empty_seconds,
       sum(if(empty_slots = 0, held, 0)) / 1e6 AS full_seconds,
       sum(held * free_bikes) / sum(held) AS avg_free_bikes
FROM pieces
WHERE held > 0
GROUP BY ALL
