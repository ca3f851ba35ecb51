WITH ingested AS MATERIALIZED ${ingest_batch}, history AS (
    SELECT * FROM ${raw_readings} AS stored ANTI JOIN ingested USING (city, ingestion_timestamp)
    UNION ALL BY NAME
    SELECT * FROM ingested
)
SELECT city, date,
       count(DISTINCT station_id) AS total_stations,
       avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       ${availability_rate} AS avg_availability_rate,
       count(*) FILTER (free_bikes = 0) / count(*) AS pct_empty_readings,
       count(*) FILTER (empty_slots = 0) / count(*) AS pct_full_readings
FROM history
GROUP BY ALL
