SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots, extra,
       ${parsed_time} AS station_timestamp,
       date_trunc('second', ingestion_timestamp + INTERVAL 500 MILLISECOND) AS ingestion_timestamp,
       city, date
FROM ${bucket_raw_readings}
