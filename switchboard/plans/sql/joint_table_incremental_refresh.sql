-- After the refresh the store holds exactly the joint table over the whole calendar.
SELECT answered_date, lca, member_number, line_group, no_of_inbound_within_office_hours_long_duration_calls,
    no_of_emails, no_of_chats
FROM (@joint_table_daily)
