-- Runs of days on which no history interval covers an office by number.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
), keys AS (SELECT DISTINCT lca, member_number FROM offices
), uncovered AS (
    SELECT k.lca, k.member_number, d.day FROM keys k CROSS JOIN days d
    WHERE NOT EXISTS (
        SELECT 1 FROM office_history h
        WHERE list_contains(string_split(k.member_number, '|'), h.old_membership_number)
          AND h.start_date IS NOT NULL AND h.end_date IS NOT NULL AND d.day BETWEEN h.start_date AND h.end_date)
), runs AS (
    SELECT lca, member_number, day,
        day - CAST(row_number() OVER (PARTITION BY lca, member_number ORDER BY day) AS INTEGER) AS island
    FROM uncovered
), per_key AS (
    SELECT lca, member_number, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days
    FROM runs GROUP BY lca, member_number, island
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
