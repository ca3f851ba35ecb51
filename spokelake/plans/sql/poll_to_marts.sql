WITH polled AS MATERIALIZED ${poll_live_feeds}, feed_payloads AS (
    SELECT request_id AS payload_id, * FROM polled WHERE request_id IS NOT NULL
), written AS MATERIALIZED (
    SELECT poll_at, city, date, ingestion_timestamp, station_id, free_bikes, empty_slots
    FROM ${station_entries} AS entries JOIN feed_payloads USING (payload_id)
    WHERE reject_reason IS NULL
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY poll_at, city, ingestion_timestamp)
), ever_stored AS (
    SELECT *, TIMESTAMP '-infinity' AS stored_at FROM ${raw_readings}
    UNION ALL BY NAME
    SELECT * RENAME (poll_at AS stored_at) FROM written
), after_run AS (
    SELECT *
    FROM (SELECT DISTINCT poll_at, poll_failed FROM polled) JOIN ever_stored ON stored_at <= poll_at
    QUALIFY stored_at = max(stored_at) OVER (PARTITION BY poll_at, city, ingestion_timestamp)
), days AS (
    SELECT poll_at, poll_failed, city, date,
           count(*) FILTER (stored_at = poll_at) AS rows_written, count(*) AS readings,
           count(DISTINCT station_id) AS stations, ${availability_rate} AS rate
    FROM after_run
    GROUP BY ALL
)
SELECT poll_at, city, poll_failed, sum(rows_written)::BIGINT AS rows_written,
       sum(readings)::BIGINT AS readings, max(date) AS latest_date,
       arg_max(stations, date) AS total_stations, arg_max_null(rate, date) AS avg_availability_rate
FROM days
GROUP BY ALL
