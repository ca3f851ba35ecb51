WITH details AS (
    SELECT city, date, free_bikes,
           [CASE WHEN regexp_full_match(written, '[+-]?[0-9]+') THEN written::DOUBLE END
            FOR written IN (CASE WHEN json_valid(extra) THEN extra END
                                ->> ['renting', 'returning', 'ebikes'])] AS known
    FROM station_readings
)
SELECT city, date,
       count(*) AS readings,
       count(known[1]) AS status_readings,
       count(*) FILTER (known[1] = 0) AS not_renting,
       count(*) FILTER (known[2] = 0) AS not_returning,
       coalesce(sum(free_bikes) FILTER (known[1] = 0), 0)::BIGINT AS locked_bikes,
       sum(known[3]) FILTER (free_bikes IS NOT NULL)
           / nullif(sum(free_bikes) FILTER (known[3] IS NOT NULL), 0) AS ebike_share
FROM details
GROUP BY ALL
