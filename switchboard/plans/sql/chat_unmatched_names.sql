-- Chat-system names containing no office stem, with their rows and chats.
SELECT c.lca, COUNT(*) AS rows, CAST(COALESCE(SUM(c.chats), 0) AS BIGINT) AS chats
FROM chat_daily c
WHERE NOT EXISTS (SELECT 1 FROM (@chat_name_bridge) b WHERE b.chat_lca = c.lca)
GROUP BY c.lca
