-- Monthly per-office totals over the joint table's rows.
SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, lca, member_number,
    CAST(SUM(no_of_inbound_within_office_hours_short_duration_calls + no_of_inbound_within_office_hours_long_duration_calls
           + no_of_inbound_outside_office_hours_short_duration_calls + no_of_inbound_outside_office_hours_long_duration_calls) AS BIGINT) AS inbound_calls,
    CAST(SUM(no_of_outbound_within_office_hours_short_duration_calls + no_of_outbound_within_office_hours_long_duration_calls
           + no_of_outbound_outside_office_hours_short_duration_calls + no_of_outbound_outside_office_hours_long_duration_calls) AS BIGINT) AS outbound_calls,
    CAST(SUM(no_of_emails) AS BIGINT) AS emails,
    CAST(SUM(responded_in_four_days) AS BIGINT) AS within_four,
    CAST(SUM(no_of_chats) AS BIGINT) AS chats,
    CAST(SUM(chat_surveys_answered) AS BIGINT) AS surveys,
    CAST(SUM(chat_csat_total_satisfied) AS BIGINT) AS satisfied
FROM (@joint_table_daily)
GROUP BY 1, 2, 3
