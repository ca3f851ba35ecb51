WITH in_areas AS (
    SELECT *, unnest(['all', 'country', 'city']) AS level,
           unnest(['all', coalesce(country, 'unknown'), city]) AS area
    FROM station_readings LEFT JOIN service_cities USING (city)
), in_periods AS (
    SELECT *, unnest(['all', strftime(date_trunc('week', date), '%Y-%m-%d')]) AS period
    FROM in_areas
)
SELECT level, area, period,
       count(*) AS readings,
       count(DISTINCT (city, station_id)) AS stations,
       ${availability_rate} AS avg_availability_rate,
       count(*) FILTER (free_bikes = 0) / count(*) AS pct_empty_readings
FROM in_periods
GROUP BY ALL
