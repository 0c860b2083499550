-- Contacts per month and channel by the number of offices rows that the joint table counts them for.
WITH keys AS (
    SELECT lca, member_number, COUNT(*) AS copies,
        regexp_replace(split_part(lca, '(', 1), '^\s+|\s+$', '', 'g') AS stem,
        CASE member_number WHEN '60/0117' THEN 'SHARED-ALDER' WHEN '60/0106' THEN 'SHARED-BIRCH'
             WHEN '60/0129' THEN 'SHARED-CEDAR' WHEN '60/0103' THEN 'SHARED-DALE' ELSE member_number END AS phone_key,
        CASE member_number WHEN '60/0152-1' THEN 'Remote Service Vale' WHEN '60/0117-1' THEN 'Pilot Project Alder'
             WHEN '20/0103-1' THEN 'Specialist Gateway North' END AS team
    FROM offices WHERE lca IS NOT NULL AND member_number IS NOT NULL GROUP BY lca, member_number
), sources AS (
    SELECT answered_date AS day, 'phone' AS channel, member_number AS number, NULL AS name, number_of_calls AS held
    FROM phone_daily
    WHERE (answered_member IS NULL OR answered_member NOT IN ('Employment Specialist Line', 'Private Tenancy Line'))
      AND outbound_any IS NOT NULL AND within_office_hours IS NOT NULL AND duration_greater_than_31 IS NOT NULL
    UNION ALL SELECT chat_date, 'chat', NULL, lca, chats FROM chat_daily
    UNION ALL SELECT closed_date, 'email', member_number, name, number_of_emails FROM (@email_sla_daily)
), dated AS (
    SELECT date_trunc('month', day)::DATE AS month, channel, number, name, SUM(held) AS held
    FROM sources WHERE day BETWEEN DATE '2023-01-02' AND DATE '2024-12-31' GROUP BY ALL
), matched AS (
    SELECT d.channel, d.number, d.name, SUM(k.copies) AS offices
    FROM (SELECT DISTINCT channel, number, name FROM dated) d JOIN keys k ON CASE
        WHEN d.channel = 'phone' THEN list_contains(string_split(k.phone_key, '|'), d.number)
        WHEN d.channel = 'chat' THEN d.name IS NOT NULL AND strpos(d.name, k.stem) > 0
        WHEN strpos(k.member_number, '-') > 0 THEN k.team IS NOT NULL AND d.name IS NOT NULL AND strpos(d.name, k.team) > 0
        ELSE list_contains(string_split(k.member_number, '|'), d.number) END
    GROUP BY ALL
)
SELECT d.month, d.channel, CAST(COALESCE(m.offices, 0) AS INTEGER) AS offices, CAST(COALESCE(SUM(d.held), 0) AS BIGINT) AS contacts
FROM dated d LEFT JOIN matched m ON m.channel = d.channel AND m.number IS NOT DISTINCT FROM d.number AND m.name IS NOT DISTINCT FROM d.name
GROUP BY ALL
