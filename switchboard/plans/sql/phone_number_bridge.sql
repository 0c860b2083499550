-- Office numbers and the phone-system numbers the phone rule matches to them.
SELECT DISTINCT o.member_number AS office_number, p.member_number AS phone_number
FROM offices o JOIN phone_daily p ON p.member_number IS NOT NULL AND list_contains(string_split(
    CASE o.member_number WHEN '60/0117' THEN 'SHARED-ALDER' WHEN '60/0106' THEN 'SHARED-BIRCH'
         WHEN '60/0129' THEN 'SHARED-CEDAR' WHEN '60/0103' THEN 'SHARED-DALE' ELSE o.member_number END, '|'), p.member_number)
