-- Chats per month and stripped pre-chat topic.
SELECT CAST(date_trunc('month', start_utc) AS DATE) AS month,
    regexp_replace(survey_advice_topic, '^\s+|\s+$', '', 'g') AS topic, COUNT(*) AS chats
FROM (@_latest_copies) WHERE start_utc IS NOT NULL GROUP BY 1, 2
