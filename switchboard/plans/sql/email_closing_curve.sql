-- Share of emails still open after each number of working days, per parent office number.
WITH t AS (
    SELECT p.member_number, CAST(t.created_at AS DATE) AS c, CAST(t.closed_at AS DATE) AS e
    FROM tasks t JOIN task_lists tl ON t.task_list_id = tl.id AND tl.title = 'National email task list'
    LEFT JOIN users u ON t.user_id = u.id
    LEFT JOIN locations l ON u.location_id = l.id
    LEFT JOIN locations p ON l.office_group_id = p.id
), u AS (
    SELECT member_number, e IS NOT NULL AND e <= DATE '2024-12-31' AS ended, c,
        CASE WHEN e <= DATE '2024-12-31' THEN e ELSE DATE '2024-12-31' END AS until
    FROM t WHERE c <= DATE '2024-12-31' AND (e IS NULL OR e >= c)
), w AS (
    SELECT member_number, ended, CAST(greatest(0, (until - c)
        - 2 * (floor((until - DATE '1970-01-04') / 7.0) - floor((c - DATE '1970-01-04') / 7.0))) AS INTEGER) AS working_days
    FROM u
), k AS (
    SELECT member_number, working_days, COUNT(*) FILTER (ended) AS closed FROM w GROUP BY 1, 2
), r AS (
    SELECT k.*, (SELECT COUNT(*) FROM w WHERE w.member_number IS NOT DISTINCT FROM k.member_number AND w.working_days >= k.working_days) AS at_risk
    FROM k WHERE closed > 0
)
SELECT member_number, working_days, at_risk, closed,
    product(1 - closed / at_risk) OVER (PARTITION BY member_number ORDER BY working_days) AS still_open
FROM r
