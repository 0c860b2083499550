-- Dense day x office table: every calendar day with every offices row, measures 0 when nothing matches.
WITH days AS (
    SELECT CAST(d AS DATE) AS answered_date FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
), grid AS (
    SELECT days.answered_date, o.lca, o.member_number FROM days CROSS JOIN offices o
), grp AS (SELECT DISTINCT * FROM (@office_group_on_day)
), phone AS (SELECT DISTINCT * FROM (@phone_buckets_by_office)
), email AS (SELECT DISTINCT * FROM (@email_metrics_by_office)
), chat AS (SELECT DISTINCT * FROM (@chat_metrics_by_office)
)
SELECT '' AS PK_ID, g.answered_date, g.lca, grp.line_group, g.member_number,
    COALESCE(p.no_of_inbound_within_office_hours_short_duration_calls, 0) AS no_of_inbound_within_office_hours_short_duration_calls,
    COALESCE(p.no_of_inbound_within_office_hours_long_duration_calls, 0) AS no_of_inbound_within_office_hours_long_duration_calls,
    COALESCE(p.no_of_inbound_outside_office_hours_short_duration_calls, 0) AS no_of_inbound_outside_office_hours_short_duration_calls,
    COALESCE(p.no_of_inbound_outside_office_hours_long_duration_calls, 0) AS no_of_inbound_outside_office_hours_long_duration_calls,
    COALESCE(p.no_of_outbound_within_office_hours_short_duration_calls, 0) AS no_of_outbound_within_office_hours_short_duration_calls,
    COALESCE(p.no_of_outbound_within_office_hours_long_duration_calls, 0) AS no_of_outbound_within_office_hours_long_duration_calls,
    COALESCE(p.no_of_outbound_outside_office_hours_short_duration_calls, 0) AS no_of_outbound_outside_office_hours_short_duration_calls,
    COALESCE(p.no_of_outbound_outside_office_hours_long_duration_calls, 0) AS no_of_outbound_outside_office_hours_long_duration_calls,
    COALESCE(e.no_of_emails, 0) AS no_of_emails,
    COALESCE(e.responded_in_four_days, 0) AS responded_in_four_days,
    COALESCE(e.responded_in_two_days, 0) AS responded_in_two_days,
    COALESCE(c.chats, 0) AS no_of_chats,
    COALESCE(c.post_chat_surveys, 0) AS chat_surveys_answered,
    COALESCE(c.csat_very_good, 0) AS chat_csat_very_good,
    COALESCE(c.csat_fairly_good, 0) AS chat_csat_fairly_good,
    COALESCE(c.csat_neither_good_nor_poor, 0) AS chat_csat_neither_good_nor_poor,
    COALESCE(c.csat_fairly_poor, 0) AS chat_csat_fairly_poor,
    COALESCE(c.csat_very_poor, 0) AS chat_csat_very_poor,
    COALESCE(c.csat_satisfied, 0) AS chat_csat_total_satisfied
FROM grid g
LEFT JOIN grp ON grp.day = g.answered_date AND grp.lca = g.lca AND grp.member_number = g.member_number
LEFT JOIN phone p ON p.answered_date = g.answered_date AND p.lca = g.lca AND p.member_number = g.member_number
LEFT JOIN email e ON e.closed_date = g.answered_date AND e.lca = g.lca AND e.member_number = g.member_number
LEFT JOIN chat c ON c.chat_date = g.answered_date AND c.lca = g.lca AND c.member_number = g.member_number
