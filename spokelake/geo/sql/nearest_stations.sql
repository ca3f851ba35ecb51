SELECT city, station_id,
       row_number() OVER (PARTITION BY city, station_id
                          ORDER BY distance_m, neighbor_city, neighbor_id) AS place,
       neighbor_city, neighbor_id, distance_m
FROM ${station_distances}
WHERE distance_m <= 1000
QUALIFY place <= 3
