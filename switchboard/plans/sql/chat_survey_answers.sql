-- One row per survey answer, headers verbatim.
WITH e AS (SELECT source_file, row_no, CASE WHEN engagement_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE engagement_id END AS engagement_id, strptime(CASE WHEN start_utc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE start_utc END, '%Y-%m-%d %H:%M:%S') AS start_utc, unnest(answers) AS a FROM chat_export)
SELECT source_file, row_no, engagement_id, start_utc, a.question AS question, CASE WHEN a.answer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE a.answer END AS answer
FROM e WHERE starts_with(a.question, 'Pre-Chat Survey - ') OR starts_with(a.question, 'Exit Survey - ')
