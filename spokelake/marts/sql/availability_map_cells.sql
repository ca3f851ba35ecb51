SELECT floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x,
       hour(ingestion_timestamp) AS hour_of_day,
       count(*) AS readings,
       count(DISTINCT (city, station_id)) AS stations,
       ${availability_rate} AS avg_availability_rate,
       count(*) FILTER (free_bikes = 0) / count(*) AS pct_empty_readings
FROM ${raw_readings}
WHERE ${valid_position}
GROUP BY ALL
