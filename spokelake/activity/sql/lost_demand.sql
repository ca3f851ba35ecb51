WITH rated AS (
    SELECT *,
           sum(greatest(-change, 0)) OVER peers / sum(pause) FILTER (bikes_before > 0) OVER peers
               AS rate
    FROM ${poll_steps}
    WINDOW peers AS (PARTITION BY city, station_id, hour(polled_at), isodow(polled_at) >= 6)
)
SELECT city, station_id, polled_at::DATE AS date,
       sum(greatest(-change, 0))::BIGINT AS pickups,
       sum(if(bikes_before = 0, pause, 0)) / 1e6 AS empty_seconds,
       sum(if(rate IS NULL, pause, 0)) / 1e6 AS unrated_seconds,
       coalesce(sum(rate * pause) FILTER (bikes_before = 0), 0) AS lost_pickups
FROM rated
GROUP BY ALL
HAVING empty_seconds > 0
