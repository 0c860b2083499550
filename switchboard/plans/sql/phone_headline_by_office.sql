-- Headline totals: long calls inside office hours, per day and office.
SELECT answered_date, lca, member_number,
    no_of_inbound_within_office_hours_long_duration_calls AS no_of_inbound_calls,
    no_of_outbound_within_office_hours_long_duration_calls AS no_of_outbound_calls
FROM (@phone_buckets_by_office)
