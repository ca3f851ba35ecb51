SELECT if(hour(ingestion_timestamp) < 12, 1, 2)::BIGINT AS write_no, date, city,
       count(*) AS rows_written,
       (sum(count(*)) OVER (PARTITION BY date, city))::BIGINT AS rows_stored
FROM ${raw_readings}
GROUP BY write_no, date, city
