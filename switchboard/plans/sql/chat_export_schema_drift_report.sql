-- Per export file and survey header: rows carrying it, rows answering it, whether it is new.
WITH a AS (SELECT source_file, unnest(answers) AS a FROM chat_export),
f AS (SELECT source_file, a.question AS question, COUNT(*) AS rows,
          COUNT(*) FILTER (WHERE a.answer IS NOT NULL AND a.answer NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>')) AS answered
      FROM a GROUP BY 1, 2)
SELECT source_file, question, rows, answered,
    source_file = MIN(source_file) OVER (PARTITION BY question) AS new_in_file
FROM f
