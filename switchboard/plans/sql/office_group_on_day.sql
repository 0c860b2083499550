-- Line group per day and office: valid intervals by number part, else by exact name, else defaults.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
), grid AS (
    SELECT days.day, o.lca, o.member_number FROM days CROSS JOIN offices o
), h AS (
    SELECT * FROM office_history WHERE start_date IS NOT NULL AND end_date IS NOT NULL
), cand AS (
    SELECT g.day, g.lca, g.member_number, 0 AS pri, h.start_date, h.end_date, h.old_ops_group
    FROM (SELECT DISTINCT * FROM grid) g JOIN h
      ON list_contains(string_split(g.member_number, '|'), h.old_membership_number) AND g.day BETWEEN h.start_date AND h.end_date
    UNION ALL
    SELECT g.day, g.lca, g.member_number, 1 AS pri, h.start_date, h.end_date, h.old_ops_group
    FROM (SELECT DISTINCT * FROM grid) g JOIN h ON h.old_lca_name = g.lca AND g.day BETWEEN h.start_date AND h.end_date
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, lca, member_number
                                 ORDER BY pri, start_date, end_date, old_ops_group NULLS LAST) AS rn
    FROM cand
)
SELECT g.day, g.lca, g.member_number,
    CASE WHEN r.day IS NOT NULL THEN r.old_ops_group
         WHEN g.member_number = '70/0122' THEN 'Riverside' ELSE 'Not in network' END AS line_group
FROM grid g LEFT JOIN ranked r ON r.rn = 1 AND r.day = g.day AND r.lca = g.lca AND r.member_number = g.member_number
