-- The dense joint table without calls before 2024.
SELECT * REPLACE (
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_inbound_within_office_hours_short_duration_calls ELSE 0 END AS no_of_inbound_within_office_hours_short_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_inbound_within_office_hours_long_duration_calls ELSE 0 END AS no_of_inbound_within_office_hours_long_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_inbound_outside_office_hours_short_duration_calls ELSE 0 END AS no_of_inbound_outside_office_hours_short_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_inbound_outside_office_hours_long_duration_calls ELSE 0 END AS no_of_inbound_outside_office_hours_long_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_outbound_within_office_hours_short_duration_calls ELSE 0 END AS no_of_outbound_within_office_hours_short_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_outbound_within_office_hours_long_duration_calls ELSE 0 END AS no_of_outbound_within_office_hours_long_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_outbound_outside_office_hours_short_duration_calls ELSE 0 END AS no_of_outbound_outside_office_hours_short_duration_calls,
    CASE WHEN answered_date >= DATE '2024-01-01' THEN no_of_outbound_outside_office_hours_long_duration_calls ELSE 0 END AS no_of_outbound_outside_office_hours_long_duration_calls)
FROM (@joint_table_daily)
