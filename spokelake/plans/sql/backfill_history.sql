WITH newest AS (
    SELECT last(payload_id ORDER BY fetched_at, payload_id)
    FROM ${checked_payloads}
    WHERE reject_reason IS NULL AND network_id IN ${listed_networks}
    GROUP BY network_id
), instants AS (
    SELECT range((now::DATE - 7)::TIMESTAMP, now, INTERVAL 30 MINUTE)
    FROM (SELECT make_timestamp(epoch_us(max(fetched_at))) AS now FROM feed_payloads)
), expanded AS (
    SELECT * REPLACE (unnest((FROM instants)) AS ingestion_timestamp),
           if(slots = 0, free_bikes + empty_slots, slots) AS capacity
    FROM ${station_entries}
    WHERE payload_id IN (FROM newest)
), modelled AS (
    SELECT *, floor(capacity * ${default_factor})::BIGINT AS bikes FROM expanded
)
SELECT station_id, name, latitude, longitude,
       if(capacity > 0, bikes, free_bikes) AS free_bikes,
       if(capacity > 0, capacity - bikes, empty_slots) AS empty_slots,
       slots, extra, strftime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S+00:00') AS "timestamp",
       ingestion_timestamp, city, ingestion_timestamp::DATE AS date
FROM modelled
