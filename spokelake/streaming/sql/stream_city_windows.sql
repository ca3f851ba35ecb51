SELECT city,
       time_bucket(INTERVAL 30 MINUTE, station_timestamp) - to_minutes(back) AS window_start,
       count(*) AS readings,
       avg(free_bikes) AS avg_free_bikes,
       count(*) FILTER (free_bikes = 0) AS empty_readings,
       count(*) FILTER (empty_slots = 0) AS full_readings
FROM (SELECT *, unnest([0, 30, 60, 90]) AS back FROM ${stage_readings})
WHERE station_timestamp IS NOT NULL
GROUP BY ALL
