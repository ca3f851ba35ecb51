WITH days AS (
    SELECT city, date, list(DISTINCT station_id) AS present FROM station_readings GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(present) OVER earlier, []) AS previous,
           coalesce(flatten(list(present) OVER earlier), []) AS ever
    FROM days
    WINDOW earlier AS (PARTITION BY city ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT city, date, len(present) AS stations,
       len([id FOR id IN present IF id NOT IN ever]) AS new_stations,
       len([id FOR id IN present IF id IN ever AND id NOT IN previous]) AS returned_stations,
       len([id FOR id IN previous IF id NOT IN present]) AS gone_stations
FROM compared
