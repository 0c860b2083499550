-- Monthly share of emails answered within four and within two working days, per office.
WITH m AS (
    SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, lca, member_number,
        CAST(SUM(no_of_emails) AS BIGINT) AS emails, SUM(responded_in_four_days) AS r4, SUM(responded_in_two_days) AS r2
    FROM (@_joint_keyed) GROUP BY 1, 2, 3
)
SELECT m.month, m.lca, m.member_number, m.emails,
    CASE WHEN m.emails = 0 THEN NULL ELSE m.r4 / m.emails END AS rate_4,
    CASE WHEN m.emails = 0 THEN NULL ELSE m.r2 / m.emails END AS rate_2
FROM offices o JOIN m ON m.lca = o.lca AND m.member_number = o.member_number
