-- uses: session_events
SELECT
    user_pseudo_id, ga_session_id, min(event_date) AS session_date,
    min(ts) AS session_start_timestamp, max(ts) AS session_end_timestamp,
    bool_or(event_name = 'first_visit')::BIGINT AS session_first_visit,
    count(*) FILTER (event_name = 'page_view') AS session_page_view_count,
    count(*) FILTER (event_name = 'add_to_cart') AS session_add_to_cart_count,
    count(*) FILTER (event_name = 'purchase') AS session_purchase_count,
    sum(usd) AS session_purchase_revenue_in_usd
FROM session_events
GROUP BY user_pseudo_id, ga_session_id
HAVING session_page_view_count > 0
