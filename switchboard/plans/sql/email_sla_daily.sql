-- Completed national email tasks per closing date, assignee office name and parent office number.
WITH t AS (
    SELECT t.id, CAST(t.closed_at AS DATE) AS closed_date, l.name, p.member_number,
        CAST(t.created_at AS DATE) AS c, CAST(t.closed_at AS DATE) AS e
    FROM tasks t
    LEFT JOIN task_lists tl ON t.task_list_id = tl.id
    LEFT JOIN users u ON t.user_id = u.id
    LEFT JOIN locations l ON u.location_id = l.id
    LEFT JOIN locations p ON l.office_group_id = p.id
    WHERE tl.title = 'National email task list' AND t.task_status = 'completed'
), wd AS (
    SELECT *, (e - c) - 2 * (floor((e - DATE '1970-01-04') / 7.0) - floor((c - DATE '1970-01-04') / 7.0)) AS working_days FROM t
)
SELECT closed_date, name, member_number,
    COUNT(DISTINCT id) AS number_of_emails,
    CAST(SUM(CASE WHEN working_days <= 4 THEN 1 ELSE 0 END) AS BIGINT) AS responses_under_4_days,
    CAST(SUM(CASE WHEN working_days <= 2 THEN 1 ELSE 0 END) AS BIGINT) AS responses_under_2_days
FROM wd GROUP BY closed_date, name, member_number
