-- Emails per day and office: named teams by assignee office name, other offices by number part.
WITH daily AS (@email_sla_daily),
keys AS (
    SELECT DISTINCT lca, member_number,
        CASE member_number WHEN '60/0152-1' THEN 'Remote Service Vale' WHEN '60/0117-1' THEN 'Pilot Project Alder'
             WHEN '20/0103-1' THEN 'Specialist Gateway North' END AS team
    FROM offices
), matched AS (
    SELECT d.*, k.lca AS o_lca, k.member_number AS o_num
    FROM daily d JOIN keys k ON CASE
        WHEN strpos(k.member_number, '-') > 0 THEN k.team IS NOT NULL AND d.name IS NOT NULL AND strpos(d.name, k.team) > 0
        ELSE list_contains(string_split(k.member_number, '|'), d.member_number) END
), per_key AS (
    SELECT closed_date, o_lca AS lca, o_num AS member_number,
        CAST(SUM(number_of_emails) AS BIGINT) AS no_of_emails,
        CAST(SUM(responses_under_4_days) AS BIGINT) AS responded_in_four_days,
        CAST(SUM(responses_under_2_days) AS BIGINT) AS responded_in_two_days
    FROM matched GROUP BY closed_date, o_lca, o_num
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
