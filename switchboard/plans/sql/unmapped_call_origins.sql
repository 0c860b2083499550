-- Distinct call-origin names that the office dimension does not hold exactly.
SELECT DISTINCT c.lca AS name FROM call_origins c
WHERE NOT EXISTS (SELECT 1 FROM offices o WHERE o.lca IS NOT DISTINCT FROM c.lca)
