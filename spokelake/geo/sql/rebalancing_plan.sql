-- Serves each city's routes one by one, carrying the list of moves made so far.
WITH RECURSIVE stations AS MATERIALIZED (
    SELECT city, station_id,
           arg_max(free_bikes - (free_bikes + empty_slots) // 2, polled_at) AS excess
    FROM ${poll_readings}
    GROUP BY ALL
), routes AS MATERIALIZED (
    SELECT near.city, near.station_id AS giver, neighbor_id AS taker,
           floor(distance_m)::BIGINT AS metres, a.excess AS surplus, -b.excess AS need,
           row_number() OVER (PARTITION BY near.city ORDER BY metres, giver, taker) AS turn
    FROM ${station_distances} AS near
    JOIN stations AS a ON a.city = near.city AND a.station_id = near.station_id
    JOIN stations AS b ON b.city = near.city AND b.station_id = neighbor_id
    WHERE neighbor_city = near.city AND distance_m <= 1000 AND a.excess > 0 AND b.excess < 0
), served AS (
    SELECT DISTINCT city, 0::BIGINT AS turn, 0::BIGINT AS bikes,
           []::STRUCT(giver VARCHAR, taker VARCHAR, bikes BIGINT)[] AS moves
    FROM routes
    UNION ALL
    SELECT city, turn, moved, list_append(moves, {'giver': giver, 'taker': taker, 'bikes': moved})
    FROM (
        SELECT routes.*, moves, least(
            surplus - coalesce(list_sum([m.bikes FOR m IN moves IF m.giver = giver]), 0),
            need - coalesce(list_sum([m.bikes FOR m IN moves IF m.taker = taker]), 0)
        )::BIGINT AS moved
        FROM served JOIN routes ON routes.city = served.city AND routes.turn = served.turn + 1
    )
)
SELECT city, giver AS from_station, taker AS to_station, bikes, metres AS distance_m
FROM served JOIN routes USING (city, turn)
WHERE bikes > 0
