-- Offices whose name contains a match of the pattern.
SELECT * FROM offices WHERE regexp_matches(lca, 'Vale')
