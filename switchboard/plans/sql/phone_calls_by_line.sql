-- Calls per answering line and month, with the excluded specialist lines flagged.
SELECT CAST(date_trunc('month', answered_date) AS DATE) AS month, answered_member,
    CAST(COALESCE(SUM(number_of_calls), 0) AS BIGINT) AS calls,
    CAST(COALESCE(SUM(number_of_calls) FILTER (WHERE outbound_any = false), 0) AS BIGINT) AS inbound,
    COALESCE(answered_member IN ('Employment Specialist Line', 'Private Tenancy Line'), false) AS excluded
FROM phone_daily GROUP BY 1, 2
