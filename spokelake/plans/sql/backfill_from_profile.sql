WITH snapshot AS (
    SELECT *, coalesce(nullif(slots, 0), free_bikes + empty_slots) AS capacity
    FROM station_readings
    WHERE free_bikes IS NOT NULL AND empty_slots IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, station_id
        ORDER BY ingestion_timestamp DESC, free_bikes DESC, empty_slots DESC, slots DESC NULLS LAST
    ) = 1
), profile AS (
    SELECT city, make_timestamp(epoch_us(instant)) AS moment, max(factor) AS factor
    FROM fill_profiles
    WHERE factor IS NOT NULL
    GROUP BY ALL
), modelled AS (
    SELECT *, least(greatest(floor(capacity * factor), 0), capacity)::BIGINT AS bikes
    FROM snapshot JOIN profile USING (city)
)
SELECT city, station_id, moment AS ingestion_timestamp,
       if(capacity > 0, bikes, free_bikes) AS free_bikes,
       if(capacity > 0, capacity - bikes, empty_slots) AS empty_slots,
       slots,
       replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS "timestamp",
       moment::DATE AS date
FROM modelled
