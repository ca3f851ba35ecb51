WITH covered AS (
    SELECT DISTINCT city, time_bucket(INTERVAL 30 MINUTE, ingestion_timestamp) AS slot
    FROM ${raw_readings}
), scheduled AS (
    SELECT city, max(slot) AS last_covered,
           unnest(generate_series(min(slot), (SELECT max(slot) FROM covered), INTERVAL 30 MINUTE))
               AS slot
    FROM covered
    GROUP BY city
), missed AS (
    SELECT *, epoch(slot) / 1800 - row_number() OVER (PARTITION BY city ORDER BY slot) AS gap
    FROM scheduled ANTI JOIN covered USING (city, slot)
)
SELECT city, min(slot) AS gap_start, max(slot) + INTERVAL 30 MINUTE AS gap_end,
       count(*) AS missed_slots, bool_and(slot > last_covered) AS ongoing
FROM missed
GROUP BY city, gap
