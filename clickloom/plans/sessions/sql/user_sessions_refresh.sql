-- uses: refreshed_sessions
SELECT
    user_pseudo_id, ga_session_id, session_date, started AS session_start_timestamp, ended AS session_end_timestamp,
    page_views AS session_page_view_count, revenue AS session_purchase_revenue, last_updated
FROM refreshed_sessions
