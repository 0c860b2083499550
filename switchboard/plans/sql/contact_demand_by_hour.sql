-- Contacts per channel, weekday and hour over the reporting days.
WITH times AS (
    SELECT 'phone' AS channel, started_at AS t FROM (SELECT DISTINCT call_id, started_at FROM phone_calls WHERE lower(direction) = 'inbound')
    UNION ALL SELECT 'chat', start_utc FROM (@_latest_copies)
    UNION ALL SELECT 'email', created_at FROM tasks WHERE task_list_id IN (SELECT id FROM task_lists WHERE title = 'National email task list')
), days AS (SELECT unnest(generate_series(DATE '2023-01-02', DATE '2024-12-31', INTERVAL 1 DAY)) AS d),
week AS (SELECT isodow(d) AS w, count(*) AS n FROM days GROUP BY 1)
SELECT c.channel, CAST(w AS INTEGER) AS weekday, CAST(h.hour AS INTEGER) AS hour, count(t) AS contacts, count(t) / any_value(n) AS mean_per_day
FROM week CROSS JOIN (SELECT unnest(['phone', 'chat', 'email']) AS channel) c CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN times ON times.channel = c.channel AND isodow(t) = w AND hour(t) = h.hour AND t >= '2023-01-02' AND t < '2025-01-01'
GROUP BY 1, 2, 3
