-- The joint table with the two headline phone totals in place of the eight buckets.
SELECT PK_ID, answered_date, lca, line_group, member_number,
    no_of_inbound_within_office_hours_long_duration_calls AS no_of_inbound_calls,
    no_of_outbound_within_office_hours_long_duration_calls AS no_of_outbound_calls,
    no_of_emails, responded_in_four_days, responded_in_two_days, no_of_chats, chat_surveys_answered,
    chat_csat_very_good, chat_csat_fairly_good, chat_csat_neither_good_nor_poor, chat_csat_fairly_poor,
    chat_csat_very_poor, chat_csat_total_satisfied
FROM (@joint_table_daily)
