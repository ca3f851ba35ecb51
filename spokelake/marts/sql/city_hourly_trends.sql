SELECT city, date, hour(station_timestamp) AS hour_of_day, dayofweek(date) AS day_of_week,
       avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       sum(free_bikes)::BIGINT AS total_free_bikes,
       count(DISTINCT station_id) AS active_stations
FROM ${stage_readings}
WHERE hour_of_day IS NOT NULL
GROUP BY ALL
