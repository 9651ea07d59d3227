-- One row per session.
-- uses: session_events
SELECT
    user_pseudo_id,
    ga_session_id,
    min(event_date) AS session_date,
    timezone('America/Los_Angeles', timezone('UTC', min(ts)))::DATE AS session_date_pt,
    min(ts) AS started,
    max(ts) AS ended,
    list(DISTINCT event_name) AS names,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(revenue) AS revenue,
    coalesce(sum(usd), 0) AS usd,
    coalesce(bool_or(engaged > 0), false) AS engaged,
    first(device.category ORDER BY device.category IS NULL, ts, device.category) AS device_category,
    coalesce(first(medium ORDER BY medium IS NULL, ts, medium), '(none)') AS medium,
    coalesce(first(source ORDER BY source IS NULL, ts, source), '(direct)') AS source,
    coalesce(first(campaign ORDER BY campaign IS NULL, ts, campaign), '(not set)') AS campaign
FROM (
    SELECT
        *,
        param['medium'].string_value AS medium,
        param['source'].string_value AS source,
        param['campaign'].string_value AS campaign
    FROM session_events
)
GROUP BY user_pseudo_id, ga_session_id
HAVING page_views > 0
