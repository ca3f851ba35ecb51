WITH known AS (
    SELECT network_id,
           last(name ORDER BY fetched_at, catalog_id, entry_no) AS name,
           last(city ORDER BY fetched_at, catalog_id, entry_no) AS city,
           last(country ORDER BY fetched_at, catalog_id, entry_no) AS country,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(DISTINCT name) AS names_seen
    FROM ${network_catalog}
    GROUP BY network_id
), wanted AS (
    SELECT network_id, true AS listed FROM ${listed_networks}
), polled AS (
    SELECT network_id, count(*) AS payloads FROM feed_payloads GROUP BY network_id
)
SELECT network_id, name, city, country, first_seen, last_seen,
       coalesce(names_seen, 0) AS names_seen,
       coalesce(listed, false) AS listed,
       coalesce(payloads, 0) AS payloads
FROM known FULL JOIN wanted USING (network_id) FULL JOIN polled USING (network_id)
