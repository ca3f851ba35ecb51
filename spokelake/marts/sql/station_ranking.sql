SELECT *, rank() OVER (PARTITION BY city, date ORDER BY avg_availability_rate NULLS LAST)
              AS utilization_rank
FROM (
    SELECT city, station_id, name, date,
           avg(free_bikes) AS avg_free_bikes,
           avg(empty_slots) AS avg_empty_slots,
           ${availability_rate} AS avg_availability_rate,
           count(*) AS reading_count
    FROM station_readings
    GROUP BY ALL
)
