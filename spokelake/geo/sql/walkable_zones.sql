WITH RECURSIVE walks AS MATERIALIZED (
    SELECT * FROM ${station_distances} WHERE distance_m <= 400
), reached AS (
    SELECT city, station_id, city AS other_city, station_id AS other_id FROM ${station_positions}
    UNION
    SELECT reached.city, reached.station_id, neighbor_city, neighbor_id
    FROM reached JOIN walks ON walks.city = other_city AND walks.station_id = other_id
)
SELECT city, station_id,
       min(other_city) AS zone_city,
       first(other_id ORDER BY other_city, other_id) AS zone_station_id,
       count(*) AS zone_size,
       (SELECT count(*) FROM walks
        WHERE walks.city = reached.city AND walks.station_id = reached.station_id) AS links
FROM reached
GROUP BY city, station_id
