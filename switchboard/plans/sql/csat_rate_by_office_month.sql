-- Monthly share of satisfied chat survey answers per office.
WITH m AS (
    SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, lca, member_number,
        CAST(SUM(chat_surveys_answered) AS BIGINT) AS surveys, CAST(SUM(chat_csat_total_satisfied) AS BIGINT) AS satisfied
    FROM (@_joint_keyed) GROUP BY 1, 2, 3
)
SELECT m.month, m.lca, m.member_number, m.surveys, m.satisfied,
    CASE WHEN m.surveys = 0 THEN NULL ELSE m.satisfied / m.surveys END AS rate
FROM offices o JOIN m ON m.lca = o.lca AND m.member_number = o.member_number
