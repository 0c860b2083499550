-- Rows per export file and overall, with earliest and latest start.
WITH s AS (SELECT source_file, strptime(CASE WHEN start_utc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>') THEN NULL ELSE start_utc END, '%Y-%m-%d %H:%M:%S') AS start_utc FROM chat_export)
SELECT source_file, COUNT(*) AS rows, MIN(start_utc) AS earliest_start, MAX(start_utc) AS latest_start FROM s GROUP BY source_file
UNION ALL
SELECT NULL, COUNT(*), MIN(start_utc), MAX(start_utc) FROM s
