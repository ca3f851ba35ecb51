WITH forms AS (
    SELECT city, nfc_normalize(lower(trim(city, E' \t\r\n'))) AS form,
           city IN (SELECT city FROM service_cities) AS configured
    FROM (SELECT city FROM station_readings UNION SELECT city FROM service_cities)
), matches AS (
    SELECT city AS spelling,
           if(configured, city, min(city) FILTER (configured) OVER (PARTITION BY form)) AS matched
    FROM forms
)
SELECT coalesce(matched, spelling) AS city, date, matched IS NOT NULL AS known,
       count(*) AS readings, count(*) FILTER (matched <> spelling) AS moved_rows,
       count(DISTINCT spelling) AS spellings, count(DISTINCT station_id) AS total_stations,
       ${availability_rate} AS avg_availability_rate
FROM station_readings JOIN matches ON station_readings.city = spelling
GROUP BY 1, 2, 3
