WITH RECURSIVE totals AS MATERIALIZED (
    SELECT city, station_id, sum(pickups) AS pickups, sum(returns) AS returns
    FROM ${station_flows}
    GROUP BY ALL
), fitted AS (
    SELECT near.city, near.station_id AS from_station, neighbor_id AS to_station, distance_m,
           a.pickups, b.returns, 0 AS stage, exp(-distance_m / 500) AS trips
    FROM ${station_distances} AS near
    JOIN totals AS a ON a.city = near.city AND a.station_id = near.station_id
    JOIN totals AS b ON b.city = near.city AND b.station_id = neighbor_id
    WHERE neighbor_city = near.city AND distance_m <= 1500 AND a.pickups > 0 AND b.returns > 0
    UNION ALL
    SELECT city, from_station, to_station, distance_m, pickups, returns, stage + 1,
           trips * if(stage % 2 = 0,
                      returns / sum(trips) OVER (PARTITION BY city, to_station),
                      pickups / sum(trips) OVER (PARTITION BY city, from_station))
    FROM fitted
    WHERE stage < 20
)
SELECT city, from_station, to_station, distance_m, trips FROM fitted WHERE stage = 20
