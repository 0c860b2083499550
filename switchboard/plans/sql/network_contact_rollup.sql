-- Monthly contacts at office, line group and month level.
WITH j AS (
    SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, line_group, member_number,
        no_of_inbound_within_office_hours_short_duration_calls + no_of_inbound_within_office_hours_long_duration_calls
        + no_of_inbound_outside_office_hours_short_duration_calls + no_of_inbound_outside_office_hours_long_duration_calls
        + no_of_outbound_within_office_hours_short_duration_calls + no_of_outbound_within_office_hours_long_duration_calls
        + no_of_outbound_outside_office_hours_short_duration_calls + no_of_outbound_outside_office_hours_long_duration_calls
        + no_of_emails + no_of_chats AS c
    FROM (@joint_table_daily)
)
SELECT 'office' AS level, month, line_group, member_number, CAST(SUM(c) AS BIGINT) AS contacts FROM j GROUP BY 2, 3, 4
UNION ALL
SELECT 'group', month, line_group, NULL, CAST(SUM(c) AS BIGINT) FROM j GROUP BY 2, 3
UNION ALL
SELECT 'month', month, NULL, NULL, CAST(SUM(c) AS BIGINT) FROM j GROUP BY 2
