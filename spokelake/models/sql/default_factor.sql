-- The default fill factor for the enclosing query's `city` and `ingestion_timestamp`.
SELECT least(greatest(in_city + 0.05e0 * sin(minute(ingestion_timestamp) * 0.1047e0), 0.25e0),
             0.85e0)
FROM (
    SELECT hour(ingestion_timestamp) AS h,
           CASE WHEN h <= 4 THEN 0.7e0 + h / 20
                WHEN h IN (7, 8) THEN 0.3e0 + (h - 7) / 10
                WHEN h IN (16, 17, 18) THEN 0.35e0 + (h - 16) / 15
                ELSE 0.5e0 + abs(h - 12) / 48 END AS workday,
           CASE WHEN isodow(ingestion_timestamp) < 6 THEN workday
                WHEN h BETWEEN 12 AND 17 THEN greatest(workday - 0.2e0, 0.3e0)
                ELSE least(workday + 0.1e0, 0.8e0) END AS any_day,
           if(city IN (SELECT known.city FROM service_cities AS known WHERE is_major),
              greatest(any_day - 0.1e0, 0.25e0), any_day) AS in_city
)
