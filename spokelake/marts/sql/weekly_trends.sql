SELECT city, date_trunc('week', date)::DATE AS week_start,
       avg(free_bikes) AS avg_free_bikes,
       ${availability_rate} AS avg_availability_rate,
       count(DISTINCT station_id) AS active_stations
FROM station_readings
GROUP BY ALL
