WITH slots AS ${slot_readings}, alternatives AS (
    SELECT near.*, slot_start, free_bikes AS bikes
    FROM ${station_distances} AS near
    JOIN slots ON slots.city = neighbor_city AND slots.station_id = neighbor_id
    WHERE distance_m <= 500 AND free_bikes > 0
)
SELECT city, station_id, slot_start,
       coalesce(sum(bikes) OVER reading, 0)::BIGINT AS bikes_nearby,
       neighbor_city, neighbor_id, distance_m
FROM slots
SEMI JOIN ${station_positions} AS positions USING (city, station_id)
LEFT JOIN alternatives USING (city, station_id, slot_start)
WHERE free_bikes = 0
WINDOW reading AS (PARTITION BY city, station_id, slot_start)
QUALIFY row_number() OVER (reading ORDER BY distance_m, neighbor_city, neighbor_id) = 1
