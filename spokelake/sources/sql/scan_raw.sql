SELECT *
FROM ${raw_readings}
WHERE date >= (SELECT max(date) - 6 FROM station_readings)
  AND city IN (SELECT city FROM service_cities WHERE is_major)
