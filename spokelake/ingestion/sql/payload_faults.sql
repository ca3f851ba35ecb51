-- Every broken field of every parsed payload, with the part and list entry that it is in.
WITH documents AS MATERIALIZED (
    SELECT * FROM ${payload_documents} WHERE document IS NOT NULL
), entries AS (
    SELECT payload_id, part, generate_subscripts(items, 1) - 1 AS entry_no, unnest(items) AS object
    FROM (
        SELECT payload_id, 'station' AS part, document -> '$.network.stations[*]' AS items
        FROM documents
        UNION ALL
        SELECT payload_id, 'vehicle', document -> '$.network.vehicles[*]' FROM documents
    )
), objects AS (
    SELECT *, part AS record FROM entries
    UNION ALL
    SELECT payload_id, part, entry_no, object -> 'extra', 'extra'
    FROM entries WHERE part = 'station' AND json_type(object, '$.extra') = 'OBJECT'
    UNION ALL
    SELECT payload_id, 'network', NULL,
           unnest([document, (document -> 'network'), (document -> 'network'),
                   (document -> '$.network.location')]),
           unnest(['payload', 'summary', 'network', 'location'])
    FROM documents
)
SELECT payload_id, part, entry_no,
       CASE WHEN json_type(object) <> 'OBJECT' THEN 'entry'
            WHEN record = 'extra' THEN 'extra' ELSE field END AS bad_field,
       if(record = 'extra', 100, field_no) AS field_no
FROM objects JOIN ${feed_fields} AS fields USING (record)
WHERE NOT ${field_is_sound}
