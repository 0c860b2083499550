-- Chat sums per day and office over chat rows whose name contains the office's name stem.
WITH keys AS (
    SELECT DISTINCT lca, member_number,
        regexp_replace(split_part(lca, '(', 1), '^\s+|\s+$', '', 'g') AS stem
    FROM offices
), per_key AS (
    SELECT c.chat_date, k.lca, k.member_number,
        CAST(COALESCE(SUM(c.chats), 0) AS BIGINT) AS chats,
        CAST(COALESCE(SUM(c.post_chat_surveys), 0) AS BIGINT) AS post_chat_surveys,
        CAST(COALESCE(SUM(c.csat_very_good), 0) AS BIGINT) AS csat_very_good,
        CAST(COALESCE(SUM(c.csat_fairly_good), 0) AS BIGINT) AS csat_fairly_good,
        CAST(COALESCE(SUM(c.csat_neither_good_nor_poor), 0) AS BIGINT) AS csat_neither_good_nor_poor,
        CAST(COALESCE(SUM(c.csat_fairly_poor), 0) AS BIGINT) AS csat_fairly_poor,
        CAST(COALESCE(SUM(c.csat_very_poor), 0) AS BIGINT) AS csat_very_poor,
        CAST(COALESCE(SUM(c.csat_satisfied), 0) AS BIGINT) AS csat_satisfied
    FROM chat_daily c JOIN keys k ON c.lca IS NOT NULL AND strpos(c.lca, k.stem) > 0
    GROUP BY c.chat_date, k.lca, k.member_number
)
SELECT p.* FROM offices o JOIN per_key p ON p.lca = o.lca AND p.member_number = o.member_number
