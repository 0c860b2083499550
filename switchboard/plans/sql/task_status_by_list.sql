-- Task counts per list title and status exactly as stored.
SELECT tl.title, t.task_status, COUNT(*) AS tasks, COUNT(t.closed_at) AS closed
FROM tasks t LEFT JOIN task_lists tl ON t.task_list_id = tl.id
GROUP BY 1, 2
