SELECT city, isodow(ingestion_timestamp) >= 6 AS is_weekend,
       hour(ingestion_timestamp) AS hour_of_day,
       count(*) AS readings, avg(fill) AS avg_fill, avg(factor) AS avg_factor,
       avg(abs(fill - factor)) AS mean_abs_error
FROM (
    SELECT *, free_bikes / (free_bikes + empty_slots) AS fill
    FROM ${raw_readings}
    WHERE free_bikes >= 0 AND empty_slots >= 0 AND free_bikes + empty_slots > 0
) AS observed
JOIN ${availability_profile} AS profile USING (city, ingestion_timestamp)
GROUP BY ALL
