-- Each station's last valid coordinates.
SELECT city, station_id, latitude, longitude
FROM station_readings
WHERE ${valid_position}
QUALIFY row_number() OVER (PARTITION BY city, station_id
                           ORDER BY ingestion_timestamp DESC, latitude DESC, longitude DESC) = 1
