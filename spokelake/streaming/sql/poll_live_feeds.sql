WITH requests AS (
    SELECT request_id, arg_min(network_id, attempt) AS network_id,
           time_bucket(INTERVAL 30 MINUTE, make_timestamp(epoch_us(arg_min(replied_at, attempt))))
               AS poll_at
    FROM feed_replies
    GROUP BY request_id
), polls AS (
    SELECT poll_at FROM requests
    UNION
    SELECT max(poll_at) + INTERVAL 30 MINUTE FROM requests HAVING count(*) > 0
), answering AS (
    SELECT poll_at, network_id, max(request_id) AS request_id FROM requests GROUP BY ALL
), fetched AS (
    SELECT poll_at, listed.network_id, request_id, coalesce(attempts, 3) AS attempts,
           coalesce(fetched_at, poll_at) AS fetched_at, body,
           if(request_id IS NULL, 'connection_error', fetch_error) AS fetch_error
    FROM polls
    JOIN ${listed_networks} AS listed ON true
    LEFT JOIN answering USING (poll_at, network_id)
    LEFT JOIN ${feed_source} AS replies USING (request_id)
)
SELECT *, bool_and(fetch_error IS NOT NULL) OVER (PARTITION BY poll_at) AS poll_failed
FROM fetched
