-- Closest office by edit distance between normalised names, for each unmatched call-origin name.
WITH n AS (SELECT DISTINCT name FROM (@unmapped_call_origins) WHERE name IS NOT NULL),
nf AS (
    SELECT n.name, o.lca,
        levenshtein(trim(regexp_replace(lower(replace(n.name, ',', '')), '\s+', ' ', 'g')),
                    trim(regexp_replace(lower(replace(o.lca, ',', '')), '\s+', ' ', 'g'))) AS d
    FROM n CROSS JOIN offices o
), best AS (
    SELECT name, lca, d, row_number() OVER (PARTITION BY name ORDER BY d, lca) AS rn FROM nf
)
SELECT name AS origin_name, CASE WHEN d <= 3 THEN lca END AS office_lca, CAST(d AS INTEGER) AS distance
FROM best WHERE rn = 1
