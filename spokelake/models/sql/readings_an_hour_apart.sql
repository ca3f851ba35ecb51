-- The readings that the forecasts predict: those of the last week with a reading an hour before.
WITH slots AS ${slot_readings}
SELECT later.city, later.station_id, later.slot_start,
       earlier.free_bikes AS earlier_bikes, later.free_bikes AS actual_bikes
FROM slots AS later JOIN slots AS earlier USING (city, station_id)
WHERE earlier.slot_start = later.slot_start - INTERVAL 1 HOUR
  AND later.slot_start >= (SELECT max(ingestion_timestamp)::DATE - 6 FROM ${raw_readings})
