SELECT date, city, (max(date) OVER () - date)::BIGINT AS age_days, age_days >= 14 AS expired,
       readings AS rows_before, if(expired, 0, readings) AS rows_after, readings AS mart_readings
FROM (SELECT date, city, count(*) AS readings FROM station_readings GROUP BY ALL)
