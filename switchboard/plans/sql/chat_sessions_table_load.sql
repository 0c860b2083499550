-- The loaded table's rows, projected.
SELECT pk_id, start_utc, engagement_id, visitor_id, skill, survey_advice_topic, survey_postcode FROM (@_cleaned_exports)
