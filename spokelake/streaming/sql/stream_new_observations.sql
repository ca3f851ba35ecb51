SELECT DISTINCT city, station_id, station_timestamp, free_bikes, empty_slots
FROM ${stage_readings}
WHERE station_timestamp IS NOT NULL
