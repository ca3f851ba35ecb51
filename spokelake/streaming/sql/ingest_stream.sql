SELECT city, ingestion_timestamp, date,
       count(*) AS readings,
       count(DISTINCT station_id) AS stations,
       sum(free_bikes)::BIGINT AS total_free_bikes,
       sum(empty_slots)::BIGINT AS total_empty_slots,
       sum(slots)::BIGINT AS total_slots
FROM ${ingest_batch}
GROUP BY ALL
