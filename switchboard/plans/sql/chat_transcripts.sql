-- Transcript table: identifying columns and full transcript text of every export row.
SELECT strptime(CASE WHEN start_utc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE start_utc END, '%Y-%m-%d %H:%M:%S') AS start_utc, CASE WHEN visitor_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE visitor_id END AS visitor_id, CASE WHEN skill IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE skill END AS skill, CASE WHEN engagement_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE engagement_id END AS engagement_id, CASE WHEN chat_start_url IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE chat_start_url END AS chat_start_url, CASE WHEN transcript IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE transcript END AS transcript
FROM chat_export
