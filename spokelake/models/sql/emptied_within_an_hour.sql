-- Whether each station that had bikes was empty an hour later, over the last week.
SELECT city, station_id, slot_start, actual_bikes = 0 AS ran_empty
FROM ${readings_an_hour_apart}
WHERE earlier_bikes > 0
