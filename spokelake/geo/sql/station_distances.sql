-- The distance from each station to every other within 0.02 degrees of latitude, or 2.2 km.
WITH positions AS ${station_positions}
SELECT a.city, a.station_id, b.city AS neighbor_city, b.station_id AS neighbor_id,
       ${haversine_metres} AS distance_m
FROM positions AS a
JOIN positions AS b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE a.city <> b.city OR a.station_id <> b.station_id
