-- Which (assignee office name, parent number) groups feed each office's email counts, and how.
WITH pairs AS (SELECT DISTINCT name, member_number FROM (@email_sla_daily)),
keys AS (
    SELECT DISTINCT member_number,
        CASE member_number WHEN '60/0152-1' THEN 'Remote Service Vale' WHEN '60/0117-1' THEN 'Pilot Project Alder'
             WHEN '20/0103-1' THEN 'Specialist Gateway North' END AS team
    FROM offices
)
SELECT DISTINCT k.member_number AS office_number, p.name, p.member_number, 'name' AS route
FROM keys k JOIN pairs p ON strpos(k.member_number, '-') > 0 AND k.team IS NOT NULL AND p.name IS NOT NULL AND strpos(p.name, k.team) > 0
UNION
SELECT DISTINCT k.member_number, p.name, p.member_number, 'number'
FROM keys k JOIN pairs p ON strpos(k.member_number, '-') = 0 AND list_contains(string_split(k.member_number, '|'), p.member_number)
