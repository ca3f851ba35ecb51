SELECT city, slot_start,
       count(*) AS stations,
       sum(free_bikes)::BIGINT AS parked_bikes,
       max(parked_bikes) OVER city_day AS fleet_size,
       stations = max(stations) OVER city_day AS complete,
       CASE WHEN complete THEN fleet_size - parked_bikes END AS bikes_in_use
FROM ${slot_readings}
GROUP BY city, slot_start
WINDOW city_day AS (PARTITION BY city, slot_start::DATE)
