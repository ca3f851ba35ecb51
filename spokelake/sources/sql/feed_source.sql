WITH requests AS (
    SELECT request_id, arg_min(network_id, attempt) AS network_id, unnest([1, 2, 3]) AS attempt
    FROM feed_replies
    GROUP BY request_id
), last_tries AS (
    SELECT request_id, requests.network_id, attempt, replied_at, http_status, body,
           coalesce(outcome, 'connection_error') AS result
    FROM requests LEFT JOIN feed_replies USING (request_id, attempt)
    WHERE attempt = 3 OR result NOT IN ('timeout', 'connection_error')
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
)
SELECT request_id, network_id, attempt::BIGINT AS attempts,
       make_timestamp(epoch_us(replied_at)) AS fetched_at,
       CASE WHEN result = 'response' AND http_status < 400 THEN body END AS body,
       CASE WHEN result <> 'response' OR http_status IS NULL THEN result
            WHEN http_status >= 400 THEN 'http_' || http_status END AS fetch_error
FROM last_tries
