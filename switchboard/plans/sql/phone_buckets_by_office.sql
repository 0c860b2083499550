-- Eight call buckets per day and office, matched by whole-part equality after the shared-line rewrite.
WITH calls AS (
    SELECT * FROM phone_daily
    WHERE answered_date >= DATE '2023-01-02'
      AND (answered_member IS NULL OR answered_member NOT IN ('Employment Specialist Line', 'Private Tenancy Line'))
), keys AS (
    SELECT DISTINCT lca, member_number,
        CASE member_number WHEN '60/0117' THEN 'SHARED-ALDER' WHEN '60/0106' THEN 'SHARED-BIRCH'
             WHEN '60/0129' THEN 'SHARED-CEDAR' WHEN '60/0103' THEN 'SHARED-DALE' ELSE member_number END AS phone_key
    FROM offices
), per_key AS (
    SELECT c.answered_date, k.lca, k.member_number,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE NOT c.outbound_any AND c.within_office_hours AND NOT c.duration_greater_than_31), 0) AS BIGINT) AS no_of_inbound_within_office_hours_short_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE NOT c.outbound_any AND c.within_office_hours AND c.duration_greater_than_31), 0) AS BIGINT) AS no_of_inbound_within_office_hours_long_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE NOT c.outbound_any AND NOT c.within_office_hours AND NOT c.duration_greater_than_31), 0) AS BIGINT) AS no_of_inbound_outside_office_hours_short_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE NOT c.outbound_any AND NOT c.within_office_hours AND c.duration_greater_than_31), 0) AS BIGINT) AS no_of_inbound_outside_office_hours_long_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE c.outbound_any AND c.within_office_hours AND NOT c.duration_greater_than_31), 0) AS BIGINT) AS no_of_outbound_within_office_hours_short_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE c.outbound_any AND c.within_office_hours AND c.duration_greater_than_31), 0) AS BIGINT) AS no_of_outbound_within_office_hours_long_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE c.outbound_any AND NOT c.within_office_hours AND NOT c.duration_greater_than_31), 0) AS BIGINT) AS no_of_outbound_outside_office_hours_short_duration_calls,
        CAST(COALESCE(SUM(c.number_of_calls) FILTER (WHERE c.outbound_any AND NOT c.within_office_hours AND c.duration_greater_than_31), 0) AS BIGINT) AS no_of_outbound_outside_office_hours_long_duration_calls
    FROM calls c JOIN keys k ON list_contains(string_split(k.phone_key, '|'), c.member_number)
    GROUP BY c.answered_date, k.lca, k.member_number
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
