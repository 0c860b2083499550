-- Per month: chats, chats by visitors with another chat in the seven days before, distinct visitors.
WITH c AS (
    SELECT visitor_id, engagement_id, start_utc FROM (@_latest_copies) WHERE visitor_id IS NOT NULL AND start_utc IS NOT NULL
), r AS (
    SELECT c.*, EXISTS (SELECT 1 FROM c o WHERE o.visitor_id = c.visitor_id AND o.engagement_id IS DISTINCT FROM c.engagement_id
                        AND o.start_utc <= c.start_utc AND date_diff('second', o.start_utc, c.start_utc) <= 604800) AS is_repeat
    FROM c
)
SELECT CAST(date_trunc('month', start_utc) AS DATE) AS month, COUNT(*) AS chats,
    COUNT(*) FILTER (WHERE is_repeat) AS repeats, COUNT(DISTINCT visitor_id) AS visitors
FROM r GROUP BY 1
