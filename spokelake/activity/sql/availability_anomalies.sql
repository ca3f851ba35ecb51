WITH with_quartiles AS (
    SELECT *, list_sort(list(free_bikes) OVER peers) AS counts,
           counts[(len(counts) + 3) // 4] AS q1,
           counts[(3 * len(counts) + 3) // 4] AS q3
    FROM ${poll_readings}
    WINDOW peers AS (PARTITION BY city, station_id, hour(polled_at), isodow(polled_at) >= 6)
)
SELECT city, station_id, polled_at AS ingestion_timestamp, free_bikes, q1, q3,
       CASE WHEN free_bikes > q3 + 3 * greatest(q3 - q1, 1) THEN 'high'
            WHEN free_bikes < q1 - 3 * greatest(q3 - q1, 1) THEN 'low' END AS direction
FROM with_quartiles
WHERE direction IS NOT NULL
