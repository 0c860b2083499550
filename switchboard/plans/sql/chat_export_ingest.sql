-- The cleaned 39-column chat table, one row per export row.
SELECT pk_id, start_utc, visitor_id, visitor_name, mcs, skill, engagement_id, agent_name, agent_login_name, agent_full_name, agent_group, chat_start_reason, chat_end_reason, chat_requested_utc, length_seconds, campaign, target_audience, engagement_name, country, state, city, isp, organization, ip_address, device, browser, operating_system, chat_start_page, chat_start_url, pre_chat_survey_exists, post_chat_survey_exists, survey_advice_topic, survey_name, survey_postcode, exit_overall_rating, exit_ease_of_use, exit_way_forward, exit_resolved, exit_would_recommend FROM (@_cleaned_exports)
