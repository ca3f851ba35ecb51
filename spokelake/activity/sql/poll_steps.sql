-- Each two consecutive readings of a station that are at most 45 minutes apart.
SELECT city, station_id, polled_at,
       lag(free_bikes) OVER history AS bikes_before,
       free_bikes - bikes_before AS change,
       epoch_us(polled_at) - epoch_us(lag(polled_at) OVER history) AS pause
FROM ${poll_readings}
WINDOW history AS (PARTITION BY city, station_id ORDER BY polled_at)
QUALIFY pause <= 45 * 60e6
