SELECT city, station_id, last_seen,
       lead(last_seen) OVER (PARTITION BY city, station_id ORDER BY last_seen) AS back_at
FROM (SELECT DISTINCT city, station_id, ingestion_timestamp AS last_seen FROM ${raw_readings})
QUALIFY coalesce(back_at, max(last_seen) OVER ()) > last_seen + INTERVAL 2 HOUR
