WITH fetches AS (
    SELECT network_id, fetched_at, bool_or(reject_reason IS NULL) AS good
    FROM ${checked_payloads}
    GROUP BY ALL
)
SELECT network_id, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       count(*) AS failed_fetches, recovered_at
FROM (
    SELECT *, min(fetched_at) FILTER (good) OVER (PARTITION BY network_id ORDER BY fetched_at DESC)
                  AS recovered_at
    FROM fetches
)
WHERE NOT good
GROUP BY network_id, recovered_at
