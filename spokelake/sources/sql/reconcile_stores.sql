WITH local_store AS ${raw_readings}, bucket AS ${bucket_raw_readings}, labelled AS (
    SELECT date, city, 'local' AS label FROM local_store
    UNION ALL
    SELECT date, city, 'bucket' FROM bucket
    UNION ALL
    SELECT date, city, 'matched' FROM (FROM local_store INTERSECT ALL FROM bucket)
)
SELECT date, city,
       count(*) FILTER (label = 'local') AS local_rows,
       count(*) FILTER (label = 'bucket') AS bucket_rows,
       count(*) FILTER (label = 'matched') AS matched_rows,
       local_rows - matched_rows AS only_local,
       bucket_rows - matched_rows AS only_bucket,
       only_local = 0 AND only_bucket = 0 AS in_sync
FROM labelled
GROUP BY date, city
