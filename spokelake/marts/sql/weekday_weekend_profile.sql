SELECT city, isodow(wall_clock) >= 6 AS is_weekend, hour(wall_clock) AS local_hour,
       count(*) AS readings,
       avg(free_bikes) AS avg_free_bikes,
       ${availability_rate} AS avg_availability_rate,
       count(*) FILTER (free_bikes = 0) / count(*) AS pct_empty_readings
FROM (
    SELECT *, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', station_timestamp)) AS wall_clock
    FROM ${stage_readings} AS staged LEFT JOIN service_cities USING (city)
    WHERE station_timestamp IS NOT NULL
)
GROUP BY ALL
