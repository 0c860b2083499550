-- Days on which an office's line group differs from the day before.
WITH g AS (SELECT DISTINCT * FROM (@office_group_on_day)),
l AS (
    SELECT day, lca, member_number, line_group AS new_group,
        lag(line_group) OVER (PARTITION BY lca, member_number ORDER BY day) AS old_group,
        lag(day) OVER (PARTITION BY lca, member_number ORDER BY day) AS prev_day
    FROM g
), per_key AS (
    SELECT day, lca, member_number, old_group, new_group FROM l
    WHERE prev_day IS NOT NULL AND old_group IS DISTINCT FROM new_group
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
