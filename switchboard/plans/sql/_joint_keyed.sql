-- Joint rows once per distinct office key, with daily inbound, outbound and all contacts.
SELECT DISTINCT answered_date, lca, member_number, line_group, no_of_emails, responded_in_four_days, responded_in_two_days,
    no_of_chats, chat_surveys_answered, chat_csat_total_satisfied,
    no_of_inbound_within_office_hours_short_duration_calls + no_of_inbound_within_office_hours_long_duration_calls
    + no_of_inbound_outside_office_hours_short_duration_calls + no_of_inbound_outside_office_hours_long_duration_calls AS inbound,
    no_of_outbound_within_office_hours_short_duration_calls + no_of_outbound_within_office_hours_long_duration_calls
    + no_of_outbound_outside_office_hours_short_duration_calls + no_of_outbound_outside_office_hours_long_duration_calls AS outbound
FROM (@joint_table_daily)
