-- Runs of at least seven consecutive quiet days per office.
WITH q AS (
    SELECT answered_date, lca, member_number FROM (@_joint_keyed) WHERE inbound + outbound + no_of_emails + no_of_chats = 0
), r AS (
    SELECT *, answered_date - CAST(row_number() OVER (PARTITION BY lca, member_number ORDER BY answered_date) AS INTEGER) AS island FROM q
), per_key AS (
    SELECT lca, member_number, MIN(answered_date) AS first_day, MAX(answered_date) AS last_day, CAST(COUNT(*) AS INTEGER) AS days
    FROM r GROUP BY lca, member_number, island HAVING COUNT(*) >= 7
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
