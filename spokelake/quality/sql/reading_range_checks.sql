SELECT city, date,
       count(*) AS readings,
       count(*) FILTER (free_bikes < 0 OR empty_slots < 0) AS negative_counts,
       count(*) FILTER (slots = 0) AS zero_capacity,
       count(*) FILTER (slots > 0 AND free_bikes > slots) AS over_capacity,
       count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180
                        OR (latitude = 0 AND longitude = 0)) AS bad_position,
       count(*) FILTER (station_timestamp > ingestion_timestamp) AS future_time,
       count(*) - count(DISTINCT (station_id, ingestion_timestamp)) AS repeated_keys
FROM ${stage_readings}
GROUP BY ALL
