SELECT city, day_of_week,
       first(hour ORDER BY bikes, hour) AS busiest_hour,
       min(bikes) AS busiest_avg_bikes,
       first(hour ORDER BY bikes DESC, hour) AS quietest_hour,
       max(bikes) AS quietest_avg_bikes,
       count(*) AS hours_seen
FROM (
    SELECT city, dayofweek(date) AS day_of_week, hour(station_timestamp) AS hour,
           avg(free_bikes::DOUBLE) AS bikes
    FROM ${stage_readings}
    WHERE free_bikes IS NOT NULL AND station_timestamp IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
