-- Visitor contact sessions split at gaps of more than thirty minutes.
WITH c AS (
    SELECT visitor_id, start_utc, skill,
        CASE WHEN lag(start_utc) OVER (PARTITION BY visitor_id ORDER BY start_utc) IS NULL
               OR date_diff('second', lag(start_utc) OVER (PARTITION BY visitor_id ORDER BY start_utc), start_utc) > 1800
             THEN 1 ELSE 0 END AS new_session
    FROM (@_latest_copies) WHERE visitor_id IS NOT NULL AND start_utc IS NOT NULL
), s AS (
    SELECT *, SUM(new_session) OVER (PARTITION BY visitor_id ORDER BY start_utc ROWS UNBOUNDED PRECEDING) AS sid FROM c
)
SELECT visitor_id, MIN(start_utc) AS session_start, MAX(start_utc) AS session_end, COUNT(*) AS chats,
    COUNT(DISTINCT skill) AS skills
FROM s GROUP BY visitor_id, sid
