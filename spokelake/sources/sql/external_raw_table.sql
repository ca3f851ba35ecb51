SELECT date, city,
       count(*) FILTER (date < (SELECT max(date) FROM station_readings)) AS rows_before,
       count(*) AS rows_after,
       sum(free_bikes)::BIGINT AS total_free_bikes
FROM station_readings
GROUP BY date, city
