WITH local_store AS ${raw_readings}
SELECT *, 'local' AS store FROM local_store
UNION ALL BY NAME
SELECT *, 'bucket' AS store
FROM ${bucket_raw_readings} AS bucket ANTI JOIN local_store USING (city, ingestion_timestamp)
