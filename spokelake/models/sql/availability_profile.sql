SELECT *, ${default_factor} AS factor
FROM (SELECT DISTINCT city, ingestion_timestamp FROM ${raw_readings})
