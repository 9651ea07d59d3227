-- uses: sessions
WITH landings AS (
    SELECT
        user_pseudo_id,
        ga_session_id,
        first(page_path ORDER BY ts, page_location)
            FILTER (event_name = 'session_start' AND page_location IS NOT NULL) AS landing_path,
        first(page_type ORDER BY ts, page_type)
            FILTER (event_name = 'page_view' AND page_type IS NOT NULL) AS landing_page_type
    FROM session_events
    GROUP BY ALL
)
SELECT
    landing_path,
    landing_page_type,
    count(*) AS sessions,
    count(*) FILTER (page_views = 1) AS single_page_sessions,
    count(*) FILTER (cart_adds > 0) AS cart_sessions,
    count(*) FILTER (purchases > 0) AS buying_sessions,
    sum(usd) AS revenue_usd,
    avg(usd) AS revenue_per_session
FROM sessions JOIN landings USING (user_pseudo_id, ga_session_id)
GROUP BY 1, 2
