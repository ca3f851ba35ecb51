SELECT city, date, side, station_id, name,
       rank() OVER (PARTITION BY city, date, side
                    ORDER BY avg_availability_rate * if(side = 'most_used', 1, -1)) AS place,
       avg_availability_rate, reading_count
FROM (SELECT *, unnest(['most_used', 'least_used']) AS side FROM ${station_ranking})
WHERE avg_availability_rate IS NOT NULL
QUALIFY place <= 3
