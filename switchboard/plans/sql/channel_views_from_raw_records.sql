-- Contacts per channel, day and office, from deduplicated chats and single calls.
SELECT 'chat' AS channel, CAST(start_utc AS DATE) AS day, agent_group AS office, COUNT(*) AS contacts
FROM (@_latest_copies) WHERE start_utc IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'phone', CAST(started_at AS DATE), member_number, COUNT(DISTINCT call_id) FROM phone_calls GROUP BY 2, 3
