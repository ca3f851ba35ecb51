SELECT network_id, date, station_id,
       count(*) AS reading_count,
       sum(free_bikes) / nullif(sum(free_bikes + empty_slots), 0) AS availability_rate,
       rank() OVER (PARTITION BY network_id, date ORDER BY availability_rate NULLS LAST)
           AS utilization_rank
FROM ${station_entries}
WHERE payload_id IN ${last_accepted_payloads}
GROUP BY network_id, date, station_id
