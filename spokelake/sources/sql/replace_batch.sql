WITH resent AS (
    SELECT * EXCLUDE (delivery_id)
             REPLACE (make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
    FROM resent_readings
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY city, ingestion_timestamp)
)
SELECT * FROM ${raw_readings} AS stored ANTI JOIN resent USING (city, ingestion_timestamp)
UNION ALL BY NAME
SELECT * FROM resent
