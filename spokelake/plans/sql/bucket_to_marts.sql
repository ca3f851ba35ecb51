WITH staged AS (
    SELECT *, date - dayofweek(date)::INTEGER AS week_start FROM ${stage_epoch_readings}
), weeks AS (
    SELECT city, week_start, count(DISTINCT station_id) AS week_stations FROM staged GROUP BY ALL
), ranked AS (
    SELECT city, date, ${availability_rate} AS rate,
           rank() OVER (PARTITION BY city, date ORDER BY rate NULLS FIRST) AS place
    FROM staged
    GROUP BY city, date, station_id, name
)
SELECT city, date,
       count(DISTINCT station_id) AS total_stations,
       ${availability_rate} AS avg_availability_rate,
       CASE WHEN count(station_timestamp) > 0 THEN dayofweek(date) + 1 END AS day_of_week,
       week_start, week_stations,
       max(ingestion_timestamp) AS latest_ingestion_timestamp,
       (SELECT min(place) FROM ranked
        WHERE ranked.city = staged.city AND ranked.date = staged.date AND rate IS NOT NULL)
           AS first_rated_rank
FROM staged JOIN weeks USING (city, week_start)
GROUP BY city, date, week_start, week_stations
