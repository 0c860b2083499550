-- The twenty days with the most inbound calls across the network.
WITH d AS (
    SELECT answered_date, CAST(COALESCE(SUM(number_of_calls), 0) AS BIGINT) AS inbound
    FROM phone_daily
    WHERE answered_date BETWEEN DATE '2023-01-02' AND DATE '2024-12-31' AND outbound_any = false
      AND (answered_member IS NULL OR answered_member NOT IN ('Employment Specialist Line', 'Private Tenancy Line'))
    GROUP BY answered_date
)
SELECT CAST(row_number() OVER (ORDER BY inbound DESC, answered_date) AS INTEGER) AS rank, answered_date, inbound
FROM d QUALIFY rank <= 20
