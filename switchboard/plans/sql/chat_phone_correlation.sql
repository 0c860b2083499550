-- Per office, Pearson correlation of daily chats with daily inbound calls.
WITH c AS (
    SELECT lca, member_number, COUNT(*) AS days,
        CASE WHEN MIN(inbound) = MAX(inbound) OR MIN(no_of_chats) = MAX(no_of_chats) THEN NULL
             ELSE corr(CAST(inbound AS DOUBLE), CAST(no_of_chats AS DOUBLE)) END AS correlation
    FROM (@_joint_keyed) GROUP BY 1, 2
)
SELECT c.* FROM offices o JOIN c ON c.lca = o.lca AND c.member_number = o.member_number
