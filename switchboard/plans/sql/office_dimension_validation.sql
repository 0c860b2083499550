-- Office rows breaking a matching rule, one row per rule broken.
WITH o AS (SELECT lca, member_number, regexp_replace(split_part(lca, '(', 1), '^\s+|\s+$', '', 'g') AS stem FROM offices)
SELECT lca, member_number, 'duplicate_lca' AS problem FROM o WHERE (SELECT COUNT(*) FROM offices x WHERE x.lca = o.lca) > 1
UNION ALL
SELECT lca, member_number, 'duplicate_number' FROM o WHERE (SELECT COUNT(*) FROM offices x WHERE x.member_number = o.member_number) > 1
UNION ALL
SELECT lca, member_number, 'padded_lca' FROM o WHERE lca <> regexp_replace(lca, '^\s+|\s+$', '', 'g')
UNION ALL
SELECT lca, member_number, 'stem_in_other' FROM o WHERE (SELECT COUNT(*) FROM offices x WHERE strpos(x.lca, o.stem) > 0) >= 2
UNION ALL
SELECT lca, member_number, 'bad_number' FROM o
WHERE len(list_filter(string_split(member_number, '|'), lambda p: NOT regexp_full_match(p, '[0-9]{2}/[0-9]{4}(-[0-9]+)?'))) > 0
