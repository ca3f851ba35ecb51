WITH last_polls AS (
    SELECT city, station_id, CASE WHEN json_valid(extra) THEN extra END AS details,
           count(DISTINCT station_id) OVER (PARTITION BY city) AS city_stations
    FROM station_readings
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY city, station_id)
)
SELECT city, lower(trim(listed ->> '$', ' ')) AS method,
       count(DISTINCT station_id) AS stations,
       stations / city_stations AS share
FROM (SELECT *, unnest(details -> '$.payment[*]') AS listed FROM last_polls)
WHERE json_type(listed) = 'VARCHAR' AND method <> ''
GROUP BY city, method, city_stations
