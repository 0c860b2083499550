-- Per agent login and day: chats, total seconds of numeric lengths, distinct skills.
SELECT agent_login_name, CAST(start_utc AS DATE) AS day, COUNT(*) AS chats,
    CAST(COALESCE(SUM(CASE WHEN regexp_full_match(length_seconds, '[0-9]+') THEN CAST(length_seconds AS BIGINT) END), 0) AS BIGINT) AS total_seconds,
    COUNT(DISTINCT skill) AS skills
FROM (@_latest_copies) WHERE start_utc IS NOT NULL GROUP BY 1, 2
