-- The dimension as text, missing values written as NULL.
SELECT COALESCE(group_name, 'NULL') AS group_name, COALESCE(lca, 'NULL') AS lca,
    COALESCE(member_number, 'NULL') AS member_number, COALESCE(line_group, 'NULL') AS line_group
FROM offices
