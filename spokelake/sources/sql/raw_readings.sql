-- The raw history, with its ingestion time as a UTC timestamp without a zone.
SELECT * REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
FROM station_readings
