WITH docks AS MATERIALIZED (
    SELECT * FROM ${normalize_stations} WHERE ${valid_position}
), checked AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM docks AS b
                          WHERE b.payload_id = a.payload_id AND ${haversine_metres} <= 100) AS stray
    FROM ${flatten_vehicles} AS a
    WHERE ${valid_position} AND payload_id IN ${last_accepted_payloads}
)
SELECT network_id, fetched_at::DATE AS date,
       count(*) AS sightings,
       count(*) FILTER (stray) AS stray_sightings,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT vehicle_id) FILTER (stray) AS stray_vehicles
FROM checked
GROUP BY ALL
