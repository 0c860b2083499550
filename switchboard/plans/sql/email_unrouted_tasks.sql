-- Completed national email tasks reaching no office number, with the first reason that applies.
SELECT t.id, CAST(t.closed_at AS DATE) AS closed_date,
    CASE WHEN t.user_id IS NULL OR u.id IS NULL THEN 'no_assignee'
         WHEN u.location_id IS NULL OR l.id IS NULL THEN 'no_location'
         WHEN l.office_group_id IS NULL OR p.id IS NULL THEN 'no_parent'
         WHEN p.member_number IS NULL THEN 'no_number'
         ELSE 'placeholder' END AS reason
FROM tasks t
JOIN task_lists tl ON t.task_list_id = tl.id
LEFT JOIN users u ON t.user_id = u.id
LEFT JOIN locations l ON u.location_id = l.id
LEFT JOIN locations p ON l.office_group_id = p.id
WHERE tl.title = 'National email task list' AND t.task_status = 'completed'
  AND (p.member_number IS NULL OR p.member_number = '0')
