WITH days AS (
    SELECT city, date,
           count(lag) AS timed_readings,
           count(*) - count(lag) AS untimed_readings,
           count(*) FILTER (lag > 3600) AS stale_readings,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
    FROM (
        SELECT city, date,
               floor((epoch_us(ingestion_timestamp) - epoch_us(station_timestamp)) / 1e6)::BIGINT
                   AS lag
        FROM ${stage_readings}
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (lags),
       lags[(timed_readings + 1) // 2] AS median_lag,
       lags[(95 * timed_readings + 99) // 100] AS p95_lag,
       lags[timed_readings] AS max_lag
FROM days
