-- Names each list lacks: dimension vs sheet, sheet vs dimension, call origins vs dimension.
WITH sheet AS (SELECT name FROM (@contact_sheet_offices))
SELECT 'offices_not_in_sheet' AS list, o.lca AS name FROM offices o
WHERE NOT EXISTS (SELECT 1 FROM sheet s WHERE s.name IS NOT DISTINCT FROM o.lca)
UNION ALL
SELECT 'sheet_not_in_offices', s.name FROM sheet s
WHERE NOT EXISTS (SELECT 1 FROM offices o WHERE o.lca IS NOT DISTINCT FROM s.name)
UNION ALL
SELECT 'origins_not_in_offices', name FROM (@unmapped_call_origins)
