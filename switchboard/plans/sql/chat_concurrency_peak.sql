-- Per skill and start day, the most chats in progress at once; checked at every chat start instant.
WITH c AS (
    SELECT skill, CAST(start_utc AS DATE) AS day, start_utc AS s,
        start_utc + to_seconds(CAST(length_seconds AS BIGINT)) AS e
    FROM (@_latest_copies) WHERE start_utc IS NOT NULL AND regexp_full_match(length_seconds, '[0-9]+')
)
SELECT g.skill, g.day, CAST(COALESCE(MAX(
    (SELECT COUNT(*) FROM c x WHERE x.skill IS NOT DISTINCT FROM g.skill AND x.day = g.day AND x.s <= i.s AND x.e > i.s)), 0) AS BIGINT) AS peak_concurrent
FROM (SELECT DISTINCT skill, day FROM c) g
LEFT JOIN c i ON i.skill IS NOT DISTINCT FROM g.skill AND i.day = g.day AND i.e > i.s
GROUP BY g.skill, g.day
