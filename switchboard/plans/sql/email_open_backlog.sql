-- Month-end counts of open national email tasks per parent office number.
WITH m AS (
    SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(d)
), t AS (
    SELECT CAST(t.created_at AS DATE) AS created_date, CAST(t.closed_at AS DATE) AS closed_date, p.member_number
    FROM tasks t
    JOIN task_lists tl ON t.task_list_id = tl.id
    LEFT JOIN users u ON t.user_id = u.id
    LEFT JOIN locations l ON u.location_id = l.id
    LEFT JOIN locations p ON l.office_group_id = p.id
    WHERE tl.title = 'National email task list' AND t.created_at IS NOT NULL
)
SELECT m.month_end, t.member_number, COUNT(*) AS open_tasks, MIN(t.created_date) AS oldest_created
FROM m JOIN t ON t.created_date <= m.month_end AND (t.closed_date IS NULL OR t.closed_date > m.month_end)
GROUP BY m.month_end, t.member_number
