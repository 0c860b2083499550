-- Top ten offices by contacts in each month.
WITH m AS (
    SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, lca, member_number,
        CAST(SUM(inbound + outbound + no_of_emails + no_of_chats) AS BIGINT) AS contacts
    FROM (@_joint_keyed) GROUP BY 1, 2, 3
), r AS (
    SELECT m.month, m.lca, m.member_number, m.contacts FROM offices o JOIN m ON m.lca = o.lca AND m.member_number = o.member_number
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY contacts DESC, member_number, lca) AS INTEGER) AS rank,
    lca, member_number, contacts
FROM r QUALIFY rank <= 10
