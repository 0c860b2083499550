-- Completed national email tasks per closing month and working-day bucket (-1..10).
WITH t AS (
    SELECT CAST(t.created_at AS DATE) AS c, CAST(t.closed_at AS DATE) AS e
    FROM tasks t JOIN task_lists tl ON t.task_list_id = tl.id
    WHERE tl.title = 'National email task list' AND t.task_status = 'completed'
), w AS (
    SELECT e, (e - c) - 2 * (floor((e - DATE '1970-01-04') / 7.0) - floor((c - DATE '1970-01-04') / 7.0)) AS wd FROM t
)
SELECT CAST(date_trunc('month', e) AS DATE) AS month, CAST(least(greatest(wd, -1), 10) AS INTEGER) AS bucket, COUNT(*) AS tasks
FROM w WHERE e IS NOT NULL AND wd IS NOT NULL GROUP BY 1, 2
