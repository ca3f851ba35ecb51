-- Expression: the ISO text in the column "timestamp" as a UTC timestamp, or null.
CASE WHEN regexp_full_match("timestamp",
    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
THEN try_cast(regexp_extract("timestamp", '^.{19}(\.\d{1,6})?') AS TIMESTAMP)
     - CASE substr("timestamp", -6, 1)
           WHEN '+' THEN try_cast(right("timestamp", 5) || ':00' AS INTERVAL)
           WHEN '-' THEN -try_cast(right("timestamp", 5) || ':00' AS INTERVAL)
           ELSE INTERVAL 0 SECOND END
END
