WITH stored AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, ingestion_timestamp) AS seed
    FROM ${raw_readings}
    WHERE free_bikes IS NOT NULL AND empty_slots IS NOT NULL
), seeded AS (
    SELECT city, gap_start, gap_end, max(seed) AS seed
    FROM ${poll_gaps} AS gaps JOIN (SELECT DISTINCT city, seed FROM stored) USING (city)
    WHERE NOT ongoing AND seed < gap_start
    GROUP BY ALL
), last_known AS (
    SELECT stored.*, gap_start, gap_end
    FROM stored JOIN seeded USING (city, seed)
    QUALIFY row_number() OVER (
        PARTITION BY stored.city, station_id, gap_start
        ORDER BY ingestion_timestamp DESC, free_bikes DESC, empty_slots DESC, slots DESC NULLS LAST,
                 name DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                 extra DESC NULLS LAST
    ) = 1
), expanded AS (
    SELECT * REPLACE (unnest(range(gap_start, gap_end, INTERVAL 30 MINUTE)) AS ingestion_timestamp),
           coalesce(nullif(slots, 0), free_bikes + empty_slots) AS capacity
    FROM last_known
), modelled AS (
    SELECT *, floor(capacity * ${default_factor})::BIGINT AS bikes FROM expanded
)
SELECT station_id, name, latitude, longitude,
       if(capacity > 0, bikes, free_bikes) AS free_bikes,
       if(capacity > 0, capacity - bikes, empty_slots) AS empty_slots,
       slots, extra, strftime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S+00:00') AS "timestamp",
       ingestion_timestamp, city, ingestion_timestamp::DATE AS date
FROM modelled
