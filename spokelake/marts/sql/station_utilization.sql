SELECT station_id, name, city, date,
       count(*) AS readings_count,
       avg(free_bikes) AS avg_free_bikes,
       avg(empty_slots) AS avg_empty_slots,
       avg(capacity) AS avg_total_slots,
       avg(free_bikes / capacity) FILTER (capacity <> 0) AS avg_utilization_rate,
       max(station_timestamp) AS latest_station_timestamp,
       max(ingestion_timestamp) AS latest_ingestion_timestamp
FROM (SELECT *, ifnull(slots, free_bikes + empty_slots) AS capacity FROM ${stage_readings})
GROUP BY ALL
