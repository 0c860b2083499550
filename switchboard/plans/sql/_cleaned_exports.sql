-- Every export row cleaned (helper for the chat export checks).
WITH src AS (SELECT *, coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your postcode')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your postcode')[1]).answer END, '') || array_to_string(list_transform(list_sort(list_filter(answers, lambda a: contains(lower(a.question), 'postcode') AND a.question <> 'Pre-Chat Survey - Web pre-chat - Your postcode')), lambda a: coalesce(CASE WHEN a.answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE a.answer END, '')), '') AS pc FROM chat_export)
SELECT source_file, row_no, '' AS pk_id,
    strptime(CASE WHEN start_utc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE start_utc END, '%Y-%m-%d %H:%M:%S') AS start_utc,
    CASE WHEN visitor_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE visitor_id END AS visitor_id,
    CASE WHEN visitor_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE visitor_name END AS visitor_name,
    CASE WHEN mcs IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE mcs END AS mcs,
    CASE WHEN skill IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE skill END AS skill,
    CASE WHEN engagement_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE engagement_id END AS engagement_id,
    CASE WHEN agent_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE agent_name END AS agent_name,
    CASE WHEN agent_login_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE agent_login_name END AS agent_login_name,
    CASE WHEN agent_full_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE agent_full_name END AS agent_full_name,
    CASE WHEN agent_group IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE agent_group END AS agent_group,
    CASE WHEN chat_start_reason IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE chat_start_reason END AS chat_start_reason,
    CASE WHEN chat_end_reason IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE chat_end_reason END AS chat_end_reason,
    strptime(CASE WHEN chat_requested_utc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE chat_requested_utc END, '%Y-%m-%d %H:%M:%S') AS chat_requested_utc,
    CASE WHEN length_seconds IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE length_seconds END AS length_seconds,
    CASE WHEN campaign IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE campaign END AS campaign,
    CASE WHEN target_audience IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE target_audience END AS target_audience,
    CASE WHEN engagement_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE engagement_name END AS engagement_name,
    CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE country END AS country,
    CASE WHEN state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE state END AS state,
    CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE city END AS city,
    CASE WHEN isp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE isp END AS isp,
    CASE WHEN organization IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE organization END AS organization,
    CASE WHEN ip_address IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE ip_address END AS ip_address,
    CASE WHEN device IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE device END AS device,
    CASE WHEN browser IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE browser END AS browser,
    CASE WHEN operating_system IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE operating_system END AS operating_system,
    CASE WHEN chat_start_page IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE chat_start_page END AS chat_start_page,
    CASE WHEN chat_start_url IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE chat_start_url END AS chat_start_url,
    CASE WHEN pre_chat_survey_exists IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE pre_chat_survey_exists END AS pre_chat_survey_exists,
    CASE WHEN post_chat_survey_exists IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE post_chat_survey_exists END AS post_chat_survey_exists,
    CASE WHEN transcript IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE transcript END AS transcript,
    CASE WHEN (left(coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?.1')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?.1')[1]).answer END, '') || coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?')[1]).answer END, ''), 354)) IS NULL OR (left(coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?.1')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?.1')[1]).answer END, '') || coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?')[1]).answer END, ''), 354)) = 'nan' THEN '' ELSE (left(coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?.1')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?.1')[1]).answer END, '') || coalesce(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - What is your question about?')[1]).answer END, ''), 354)) END AS survey_advice_topic,
    CASE WHEN (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your name')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your name')[1]).answer END, 99)) IS NULL OR (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your name')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your name')[1]).answer END, 99)) = 'nan' THEN '' ELSE (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your name')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Pre-Chat Survey - Web pre-chat - Your name')[1]).answer END, 99)) END AS survey_name,
    CASE WHEN (left(left(replace(upper(pc), ' ', ''), greatest(length(replace(upper(pc), ' ', '')) - 3, 0)) || ' ' || right(replace(upper(pc), ' ', ''), 3), 40)) IS NULL OR (left(left(replace(upper(pc), ' ', ''), greatest(length(replace(upper(pc), ' ', '')) - 3, 0)) || ' ' || right(replace(upper(pc), ' ', ''), 3), 40)) = 'nan' THEN '' ELSE (left(left(replace(upper(pc), ' ', ''), greatest(length(replace(upper(pc), ' ', '')) - 3, 0)) || ' ' || right(replace(upper(pc), ' ', ''), 3), 40)) END AS survey_postcode,
    CASE WHEN (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Overall rating')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Overall rating')[1]).answer END, 99)) IS NULL OR (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Overall rating')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Overall rating')[1]).answer END, 99)) = 'nan' THEN '' ELSE (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Overall rating')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Overall rating')[1]).answer END, 99)) END AS exit_overall_rating,
    CASE WHEN (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Ease of use')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Ease of use')[1]).answer END, 99)) IS NULL OR (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Ease of use')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Ease of use')[1]).answer END, 99)) = 'nan' THEN '' ELSE (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Ease of use')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Ease of use')[1]).answer END, 99)) END AS exit_ease_of_use,
    CASE WHEN (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Found a way forward')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Found a way forward')[1]).answer END, 49)) IS NULL OR (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Found a way forward')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Found a way forward')[1]).answer END, 49)) = 'nan' THEN '' ELSE (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Found a way forward')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Found a way forward')[1]).answer END, 49)) END AS exit_way_forward,
    CASE WHEN (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Problem resolved')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Problem resolved')[1]).answer END, 49)) IS NULL OR (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Problem resolved')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Problem resolved')[1]).answer END, 49)) = 'nan' THEN '' ELSE (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Problem resolved')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Problem resolved')[1]).answer END, 49)) END AS exit_resolved,
    CASE WHEN (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Would recommend')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Would recommend')[1]).answer END, 49)) IS NULL OR (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Would recommend')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Would recommend')[1]).answer END, 49)) = 'nan' THEN '' ELSE (left(CASE WHEN (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Would recommend')[1]).answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE (list_filter(answers, lambda a: a.question = 'Exit Survey - After-chat survey - Would recommend')[1]).answer END, 49)) END AS exit_would_recommend
FROM src
