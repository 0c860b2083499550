-- Weekly (Monday-started) inbound and outbound calls per office, with the change on the week before.
WITH w AS (
    SELECT CAST(date_trunc('week', answered_date) AS DATE) AS week, lca, member_number,
        CAST(SUM(inbound) AS BIGINT) AS inbound, CAST(SUM(outbound) AS BIGINT) AS outbound
    FROM (@_joint_keyed) GROUP BY 1, 2, 3
), per_key AS (
    SELECT a.week, a.lca, a.member_number, a.inbound, a.outbound, b.inbound AS prev_inbound, a.inbound - b.inbound AS inbound_change
    FROM w a LEFT JOIN w b ON b.lca = a.lca AND b.member_number = a.member_number AND b.week = a.week - 7
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
