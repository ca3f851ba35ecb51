-- The cloud store's readings, with nanoseconds cut down to microseconds.
SELECT * REPLACE (
    make_timestamp((ingestion_timestamp - (ingestion_timestamp % 1000 + 1000) % 1000) // 1000)
        AS ingestion_timestamp)
FROM bucket_readings
