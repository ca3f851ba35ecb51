-- The half-hours that imputation estimates, with the count that was held back, if there was one.
WITH slots AS (
    SELECT *, epoch(slot_start) / 1800 % 11 >= 2 AS visible FROM ${slot_readings}
), grid AS (
    SELECT city, station_id,
           unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 30 MINUTE))
               AS slot_start
    FROM slots
    WHERE visible
    GROUP BY city, station_id
)
SELECT grid.*, free_bikes AS actual_bikes
FROM grid LEFT JOIN slots USING (city, station_id, slot_start)
WHERE visible IS NOT TRUE
