-- First copies that lie in a file of a later month than their chat.
WITH copies AS (
    SELECT *, regexp_extract(source_file, '[0-9]{4}-(0[1-9]|1[0-2])') AS month FROM (@_cleaned_exports) WHERE engagement_id IS NOT NULL
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY month, source_file, row_no) AS n FROM copies WHERE month <> ''
)
SELECT engagement_id, skill, start_utc, source_file,
       CAST(date_diff('month', date_trunc('month', start_utc), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_late
FROM firsts WHERE n = 1 AND date_trunc('month', start_utc) < CAST(month || '-01' AS DATE)
