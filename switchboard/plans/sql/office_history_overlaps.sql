-- Pairs of intervals of one office number that share at least one day.
WITH h AS (
    SELECT old_membership_number, start_date, end_date, old_ops_group,
        row_number() OVER (PARTITION BY old_membership_number ORDER BY start_date, end_date, old_ops_group NULLS LAST) AS rn
    FROM office_history
    WHERE old_membership_number IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT a.old_membership_number AS number, a.start_date AS first_start, a.end_date AS first_end, a.old_ops_group AS first_group,
    b.start_date AS second_start, b.end_date AS second_end, b.old_ops_group AS second_group,
    CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM h a JOIN h b ON a.old_membership_number = b.old_membership_number AND a.rn < b.rn
    AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
