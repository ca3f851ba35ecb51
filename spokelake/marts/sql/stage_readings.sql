SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots, extra,
       ${parsed_time} AS station_timestamp, ingestion_timestamp, city, date
FROM ${raw_readings}
