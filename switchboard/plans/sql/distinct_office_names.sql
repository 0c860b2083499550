-- Distinct office names.
SELECT DISTINCT lca FROM offices
