-- Phone-system numbers reaching no office, with their volume and date span.
SELECT p.member_number, COUNT(*) AS rows, CAST(COALESCE(SUM(p.number_of_calls), 0) AS BIGINT) AS calls,
    MIN(p.answered_date) AS first_date, MAX(p.answered_date) AS last_date
FROM phone_daily p
WHERE p.answered_date >= DATE '2023-01-02'
  AND (p.answered_member IS NULL OR p.answered_member NOT IN ('Employment Specialist Line', 'Private Tenancy Line'))
  AND NOT EXISTS (SELECT 1 FROM (@phone_number_bridge) b WHERE b.phone_number = p.member_number)
GROUP BY p.member_number
