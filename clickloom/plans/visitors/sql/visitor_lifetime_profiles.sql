-- uses: sessions
WITH events AS (
    SELECT e.*, s.started, min(ts) FILTER (event_name = 'purchase') OVER (PARTITION BY user_pseudo_id) AS bought
    FROM session_events e JOIN sessions s USING (user_pseudo_id, ga_session_id)
)
SELECT
    user_pseudo_id,
    count(DISTINCT ga_session_id) AS sessions,
    min(ts) AS first_seen_at,
    max(ts) AS last_seen_at,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    coalesce(sum(usd), 0) AS revenue_usd,
    max(user_ltv.revenue) AS ltv_revenue,
    first(traffic_source.medium ORDER BY traffic_source.medium IS NULL, ts,
        traffic_source.medium) AS acquisition_medium,
    min(bought) AS first_purchase_at,
    nullif(count(DISTINCT ga_session_id) FILTER (started <= bought), 0) AS sessions_to_purchase
FROM events
GROUP BY user_pseudo_id
