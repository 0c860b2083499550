-- Calls per combination of the six attributes; copies of a call count once.
SELECT CAST(started_at AS DATE) AS answered_date, member_number, answered_member,
       CASE lower(direction) WHEN 'outbound' THEN true WHEN 'inbound' THEN false END AS outbound_any,
       isodow(started_at) <= 5 AND hour(started_at) >= 9 AND hour(started_at) < 17 AS within_office_hours,
       duration_seconds > 31 AS duration_greater_than_31,
       count(DISTINCT call_id) AS number_of_calls
FROM phone_calls GROUP BY ALL
