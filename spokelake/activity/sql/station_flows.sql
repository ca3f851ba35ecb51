SELECT city, station_id, polled_at::DATE AS date,
       count(*) AS steps,
       coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS pickups,
       coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS returns,
       max(abs(change)) AS largest_change
FROM ${poll_steps}
GROUP BY ALL
