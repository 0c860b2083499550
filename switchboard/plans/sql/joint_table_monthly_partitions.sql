-- The stored table holds the joint table's rows with their month.
SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, answered_date, lca, member_number, line_group,
    no_of_emails, no_of_chats
FROM (@joint_table_daily)
