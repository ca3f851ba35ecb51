SELECT city, date,
       count(DISTINCT station_id) AS total_stations,
       avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       ${availability_rate} AS avg_availability_rate,
       count(*) FILTER (free_bikes = 0) / count(*) AS pct_empty_readings,
       count(*) FILTER (empty_slots = 0) / count(*) AS pct_full_readings
FROM station_readings
GROUP BY ALL
