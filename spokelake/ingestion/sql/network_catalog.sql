WITH documents AS MATERIALIZED (
    SELECT catalog_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           ${json_document} AS document
    FROM network_catalogs
), entries AS (
    SELECT catalog_id, generate_subscripts(document -> '$.networks[*]', 1) - 1 AS entry_no,
           fetched_at, unnest(document -> '$.networks[*]') AS network
    FROM documents
), objects AS (
    SELECT catalog_id, unnest([network, (network -> 'location')]) AS object,
           unnest(['summary', 'location']) AS record
    FROM entries
), invalid AS (
    SELECT catalog_id FROM objects JOIN ${feed_fields} AS fields USING (record)
    WHERE NOT ${field_is_sound}
)
SELECT catalog_id, entry_no, fetched_at, network ->> 'id' AS network_id, summary.*
FROM entries, LATERAL ${summary_fields} AS summary
WHERE catalog_id NOT IN (FROM invalid)
