-- uses: session_events
SELECT
    user_pseudo_id, ga_session_id, min(event_date) AS session_date,
    min(ts) AS session_start_timestamp, max(ts) AS session_end_timestamp,
    count(*) FILTER (event_name = 'page_view') AS session_page_view_count,
    sum(revenue) AS session_purchase_revenue,
    if(
        max(loaded_at) > TIMESTAMPTZ '2024-03-27 22:00:00+00', TIMESTAMP '2024-03-31 22:00:00',
        TIMESTAMP '2024-03-27 22:00:00'
    ) AS last_updated
FROM session_events
GROUP BY user_pseudo_id, ga_session_id
HAVING session_page_view_count > 0
