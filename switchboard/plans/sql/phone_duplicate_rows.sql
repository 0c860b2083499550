-- Phone view rows that occur more than once with identical values.
SELECT answered_date, member_number, answered_member, outbound_any, within_office_hours, duration_greater_than_31,
    number_of_calls, COUNT(*) AS copies
FROM phone_daily GROUP BY ALL HAVING COUNT(*) > 1
