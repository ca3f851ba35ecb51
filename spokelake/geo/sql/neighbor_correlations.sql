WITH slots AS ${slot_readings}
SELECT near.city, near.station_id AS station_a, neighbor_id AS station_b, distance_m,
       count(*) AS shared_slots,
       CASE WHEN count(DISTINCT a.free_bikes) > 1 AND count(DISTINCT b.free_bikes) > 1
            THEN corr(a.free_bikes, b.free_bikes) END AS correlation
FROM ${station_distances} AS near
JOIN slots AS a ON a.city = near.city AND a.station_id = near.station_id
JOIN slots AS b ON b.city = near.city AND b.station_id = neighbor_id AND b.slot_start = a.slot_start
WHERE neighbor_city = near.city AND near.station_id < neighbor_id AND distance_m <= 500
GROUP BY ALL
HAVING shared_slots >= 24
