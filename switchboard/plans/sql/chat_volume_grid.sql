-- Chats per calendar day for every distinct office name, exact name match.
WITH days AS (
    SELECT CAST(d AS DATE) AS answered_date FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
)
SELECT d.answered_date, n.lca,
    CAST(COALESCE((SELECT SUM(c.chats) FROM chat_daily c WHERE c.chat_date = d.answered_date AND c.lca = n.lca), 0) AS BIGINT) AS no_of_chats
FROM days d CROSS JOIN (SELECT DISTINCT lca FROM offices) n
