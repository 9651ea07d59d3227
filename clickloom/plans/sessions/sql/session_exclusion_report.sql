-- uses: sessions
SELECT
    e.event_date,
    CASE
        WHEN e.user_pseudo_id IS NULL THEN 'no_user'
        WHEN e.ga_session_id IS NULL THEN 'no_session'
        WHEN s.started IS NULL THEN 'no_page_view'
        ELSE 'included'
    END AS outcome,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    coalesce(sum(e.usd), 0) AS revenue_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY e.event_date) AS event_share
FROM flat e LEFT JOIN sessions s USING (user_pseudo_id, ga_session_id)
WHERE event_name IN ('session_start', 'first_visit') OR event_name IN (SELECT stage FROM stages)
GROUP BY 1, 2
