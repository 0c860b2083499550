-- Working days from creation to closing: calendar days minus two per Sunday-started week boundary.
WITH d AS (
    SELECT id, CAST(created_at AS DATE) AS created_date, CAST(closed_at AS DATE) AS closed_date FROM tasks
), w AS (
    SELECT *, CAST((closed_date - created_date)
        - 2 * (floor((closed_date - DATE '1970-01-04') / 7.0) - floor((created_date - DATE '1970-01-04') / 7.0)) AS INTEGER) AS working_days
    FROM d
)
SELECT id, created_date, closed_date, working_days,
    CASE WHEN working_days <= 4 THEN 1 ELSE 0 END AS within_4,
    CASE WHEN working_days <= 2 THEN 1 ELSE 0 END AS within_2
FROM w
