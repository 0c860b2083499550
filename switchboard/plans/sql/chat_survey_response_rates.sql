-- Per skill and month, the share of chats with a pre-chat and with an exit survey.
SELECT skill, CAST(date_trunc('month', start_utc) AS DATE) AS month, COUNT(*) AS chats,
    AVG(CASE WHEN pre_chat_survey_exists = 'Yes' THEN 1.0 ELSE 0.0 END) AS pre_rate,
    AVG(CASE WHEN post_chat_survey_exists = 'Yes' THEN 1.0 ELSE 0.0 END) AS post_rate
FROM (@_latest_copies) WHERE start_utc IS NOT NULL GROUP BY 1, 2
