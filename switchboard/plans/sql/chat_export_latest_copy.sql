-- Deduplicated cleaned chats.
SELECT engagement_id, source_file, row_no, start_utc, skill, visitor_id, survey_advice_topic, survey_postcode
FROM (@_latest_copies)
