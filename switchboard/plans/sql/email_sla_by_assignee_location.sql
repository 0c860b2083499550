-- Monthly service levels per assignee location name and parent number.
WITH t AS (
    SELECT CAST(t.created_at AS DATE) AS c, CAST(t.closed_at AS DATE) AS e, l.name, p.member_number
    FROM tasks t
    LEFT JOIN task_lists tl ON t.task_list_id = tl.id
    LEFT JOIN users u ON t.user_id = u.id
    LEFT JOIN locations l ON u.location_id = l.id
    LEFT JOIN locations p ON l.office_group_id = p.id
    WHERE tl.title = 'National email task list' AND t.task_status = 'completed'
), w AS (
    SELECT *, (e - c) - 2 * (floor((e - DATE '1970-01-04') / 7.0) - floor((c - DATE '1970-01-04') / 7.0)) AS wd FROM t
)
SELECT CAST(date_trunc('month', e) AS DATE) AS month, name, member_number, COUNT(*) AS emails,
    AVG(CASE WHEN wd <= 4 THEN 1 ELSE 0 END) AS rate_4, AVG(CASE WHEN wd <= 2 THEN 1 ELSE 0 END) AS rate_2,
    AVG(wd) AS mean_working_days
FROM w WHERE e IS NOT NULL GROUP BY 1, 2, 3
