-- Chats over the trailing seven days and the seven before, per office and day.
WITH k AS (SELECT * FROM (@_joint_keyed)),
per_key AS (
    SELECT a.answered_date, a.lca, a.member_number,
        CAST(COALESCE(SUM(b.no_of_chats) FILTER (WHERE b.answered_date BETWEEN a.answered_date - 6 AND a.answered_date), 0) AS BIGINT) AS chats_7d,
        CAST(COALESCE(SUM(b.no_of_chats) FILTER (WHERE b.answered_date BETWEEN a.answered_date - 13 AND a.answered_date - 7), 0) AS BIGINT) AS prev_7d
    FROM k a JOIN k b ON b.lca = a.lca AND b.member_number = a.member_number
        AND b.answered_date BETWEEN a.answered_date - 13 AND a.answered_date
    GROUP BY 1, 2, 3
)
SELECT p.*, p.chats_7d - p.prev_7d AS change FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
