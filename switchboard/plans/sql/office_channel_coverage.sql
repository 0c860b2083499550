-- Per month and office, which channels carry any activity.
WITH m AS (
    SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, lca, member_number,
        SUM(inbound + outbound) AS calls, SUM(no_of_emails) AS emails, SUM(no_of_chats) AS chats
    FROM (@_joint_keyed) GROUP BY 1, 2, 3
)
SELECT m.month, m.lca, m.member_number, m.calls > 0 AS has_phone, m.emails > 0 AS has_email, m.chats > 0 AS has_chat,
    CAST((m.calls > 0)::INT + (m.emails > 0)::INT + (m.chats > 0)::INT AS INTEGER) AS channels
FROM offices o JOIN m ON m.lca = o.lca AND m.member_number = o.member_number
