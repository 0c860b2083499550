-- Office and chat-system name pairs where the chat name contains the office's name stem.
SELECT DISTINCT o.lca AS office_lca, c.lca AS chat_lca
FROM offices o JOIN chat_daily c
  ON c.lca IS NOT NULL AND strpos(c.lca, regexp_replace(split_part(o.lca, '(', 1), '^\s+|\s+$', '', 'g')) > 0
