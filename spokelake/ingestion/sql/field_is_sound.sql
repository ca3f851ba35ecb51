-- Whether the enclosing query's JSON `object` has a sound value for its row of feed_fields.
SELECT CASE
    WHEN kind = 'NULL' THEN NOT required
    WHEN type = 'text' THEN kind = 'VARCHAR'
    WHEN type = 'time' THEN kind = 'VARCHAR' AND ${parsed_time} IS NOT NULL
    WHEN type = 'object' THEN kind = 'OBJECT'
    WHEN type = 'list' THEN kind = 'ARRAY'
    WHEN type = 'bool'
        THEN written IN ('true', 'false', '1', '0') OR coalesce(amount IN (0, 1), false)
    WHEN kind = 'VARCHAR' THEN CASE type
        WHEN 'int'
            THEN regexp_full_match(written, '[+-]?[0-9]+')
                 AND try_cast(written AS BIGINT) IS NOT NULL
        WHEN 'float'
            THEN regexp_full_match(written, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        ELSE type IN ('int_or_text', 'text_or_texts') END
    WHEN type = 'float' THEN amount IS NOT NULL
    WHEN type IN ('int', 'int_or_text')
        THEN kind = 'BOOLEAN' OR coalesce(amount = try_cast(written AS BIGINT), false)
    ELSE kind = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
END
FROM (
    SELECT coalesce(object -> preferred_key, object -> field) AS value,
           coalesce(json_type(value), 'NULL') AS kind,
           value ->> '$' AS written,
           written AS "timestamp",
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN written::DOUBLE END AS amount
)
