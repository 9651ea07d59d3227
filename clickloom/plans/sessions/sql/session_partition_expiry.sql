-- uses: sessions
SELECT
    session_date_pt,
    count(*) AS sessions_before,
    session_date_pt + 30 <= DATE '2024-03-31' AS expired,
    if(expired, 0, count(*)) AS sessions_after
FROM sessions
GROUP BY session_date_pt
