-- One usable reading per station and poll, with the state that it shows.
SELECT city, station_id, ingestion_timestamp AS polled_at, free_bikes, empty_slots,
       CASE WHEN free_bikes = 0 THEN if(empty_slots = 0, 'offline', 'empty')
            ELSE if(empty_slots = 0, 'full', 'normal') END AS state
FROM ${raw_readings}
WHERE free_bikes >= 0 AND empty_slots >= 0
QUALIFY row_number() OVER (PARTITION BY city, station_id, ingestion_timestamp
                           ORDER BY free_bikes DESC, empty_slots DESC) = 1
