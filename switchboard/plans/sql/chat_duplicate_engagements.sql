-- Engagements in more than one export row, and whether their copies agree apart from file and row.
SELECT engagement_id, COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files, MIN(source_file) AS first_file,
    MAX(source_file) AS last_file, COUNT(DISTINCT (start_utc, visitor_id, visitor_name, mcs, skill, engagement_id, agent_name, agent_login_name, agent_full_name, agent_group, chat_start_reason, chat_end_reason, chat_requested_utc, length_seconds, campaign, target_audience, engagement_name, country, state, city, isp, organization, ip_address, device, browser, operating_system, chat_start_page, chat_start_url, pre_chat_survey_exists, post_chat_survey_exists, transcript, answers)) = 1 AS same_content
FROM chat_export WHERE engagement_id IS NOT NULL GROUP BY engagement_id HAVING COUNT(*) > 1
