WITH extras AS (
    SELECT network_id, fetched_at, unnest(document -> '$.network.stations[*].extra') AS extra
    FROM ${payload_documents}
)
SELECT network_id, member.key AS extra_key,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
       count(*) AS entries, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       member.key IN (SELECT unnest([field, preferred_key]) FROM ${feed_fields}
                      WHERE record = 'extra') AS declared
FROM extras, json_each(extra) AS member
WHERE json_type(extra) = 'OBJECT'
GROUP BY network_id, member.key, json_kind
