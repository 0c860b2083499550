-- Per skill and start day: chats with both times, mean and max wait, and waits over five minutes.
WITH w AS (
    SELECT skill, CAST(start_utc AS DATE) AS day, date_diff('second', chat_requested_utc, start_utc) AS w
    FROM (@_latest_copies) WHERE start_utc IS NOT NULL AND chat_requested_utc IS NOT NULL
)
SELECT skill, day, COUNT(*) AS chats, AVG(w) AS mean_wait_s, CAST(MAX(w) AS BIGINT) AS max_wait_s,
    COUNT(*) FILTER (WHERE w > 300) AS over_5_min
FROM w GROUP BY 1, 2
