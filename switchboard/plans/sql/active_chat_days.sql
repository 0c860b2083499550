-- Calendar days with any chat row.
SELECT DISTINCT chat_date AS day FROM chat_daily WHERE chat_date BETWEEN DATE '2023-01-02' AND DATE '2024-12-31'
