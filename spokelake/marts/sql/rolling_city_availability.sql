SELECT days.city, days.date,
       count(DISTINCT period.date) AS days_seen,
       count(*) AS readings,
       count(DISTINCT station_id) AS active_stations,
       ${availability_rate} AS avg_availability_rate
FROM (SELECT DISTINCT city, date FROM station_readings) AS days
JOIN station_readings AS period
    ON period.city = days.city AND period.date BETWEEN days.date - 6 AND days.date
GROUP BY ALL
