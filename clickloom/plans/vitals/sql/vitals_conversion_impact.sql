-- uses: sessions
WITH first_loads AS (
    SELECT user_pseudo_id, ga_session_id, first(finite_value ORDER BY ts, finite_value) AS lcp
    FROM visit_events
    WHERE event_name = 'LCP' AND finite_value IS NOT NULL
    GROUP BY ALL
), devices AS (
    SELECT user_pseudo_id, ga_session_id, min(device.category) AS category FROM session_events GROUP BY ALL
)
SELECT
    category AS device_category,
    CASE WHEN lcp <= 2500 THEN 'fast' WHEN lcp <= 4000 THEN 'moderate' WHEN lcp > 4000 THEN 'slow'
        ELSE 'unmeasured' END AS lcp_band,
    count(*) AS sessions,
    count(*) FILTER (page_views = 1) AS single_page_sessions,
    count(*) FILTER (purchases > 0) AS buying_sessions,
    buying_sessions / count(*) AS conversion_rate,
    sum(usd) AS revenue_usd
FROM sessions JOIN devices USING (user_pseudo_id, ga_session_id) LEFT JOIN first_loads USING (user_pseudo_id,
    ga_session_id)
GROUP BY 1, 2
