-- Per day and line group: offices, calls, emails and chats of the joint table's rows.
SELECT answered_date, line_group, COUNT(*) AS offices,
    CAST(SUM(no_of_inbound_within_office_hours_short_duration_calls + no_of_inbound_within_office_hours_long_duration_calls
           + no_of_inbound_outside_office_hours_short_duration_calls + no_of_inbound_outside_office_hours_long_duration_calls
           + no_of_outbound_within_office_hours_short_duration_calls + no_of_outbound_within_office_hours_long_duration_calls
           + no_of_outbound_outside_office_hours_short_duration_calls + no_of_outbound_outside_office_hours_long_duration_calls) AS BIGINT) AS calls,
    CAST(SUM(no_of_emails) AS BIGINT) AS emails,
    CAST(SUM(no_of_chats) AS BIGINT) AS chats
FROM (@joint_table_daily)
GROUP BY 1, 2
