WITH sightings AS MATERIALIZED (
    SELECT *
    FROM ${flatten_vehicles}
    WHERE ${valid_position}
    QUALIFY row_number() OVER (PARTITION BY network_id, vehicle_id, fetched_at
                               ORDER BY payload_id DESC, entry_no DESC) = 1
)
SELECT a.network_id, a.vehicle_id, a.fetched_at AS left_at, b.fetched_at AS arrived_at,
       a.latitude AS from_latitude, a.longitude AS from_longitude,
       b.latitude AS to_latitude, b.longitude AS to_longitude,
       ${haversine_metres} AS distance_m, b.kind
FROM sightings AS a ASOF JOIN sightings AS b
    ON a.network_id = b.network_id AND a.vehicle_id = b.vehicle_id AND a.fetched_at < b.fetched_at
WHERE distance_m > 100
