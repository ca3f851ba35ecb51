WITH outcomes AS (
    SELECT network_id,
           strftime(time_bucket(INTERVAL 30 MINUTE, fetched_at), '%Y-%m-%d %H:%M') AS run,
           reject_reason IS NULL AS accepted,
           json_array_length(document, '$.network.stations') AS entries
    FROM ${checked_payloads}
)
SELECT CASE grouping(network_id, run) WHEN 1 THEN 'network' WHEN 2 THEN 'run' ELSE 'total' END
           AS level,
       coalesce(network_id, run, 'all') AS item,
       count(*) FILTER (accepted) AS succeeded,
       count(*) FILTER (NOT accepted) AS failed,
       coalesce(sum(entries) FILTER (accepted), 0)::BIGINT AS stations
FROM outcomes
GROUP BY GROUPING SETS ((network_id), (run), ())
