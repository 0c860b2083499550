-- Trailing 28-day inbound calls per office and day.
WITH k AS (SELECT * FROM (@_joint_keyed)),
per_key AS (
    SELECT a.answered_date, a.lca, a.member_number, CAST(SUM(b.inbound) AS BIGINT) AS inbound_28d,
        CAST(COUNT(*) AS INTEGER) AS days_in_window
    FROM k a JOIN k b ON b.lca = a.lca AND b.member_number = a.member_number
        AND b.answered_date BETWEEN a.answered_date - 27 AND a.answered_date
    GROUP BY 1, 2, 3
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
