-- uses: visit_events
WITH facts AS (
    SELECT
        user_pseudo_id,
        ga_session_id,
        if(bool_or(event_name = 'first_visit'), 'New user', 'Returning user') AS user_type,
        if(bool_or(engaged > 0), 'Engaged', 'Not engaged') AS session_engagement,
        sum(revenue) AS session_revenue
    FROM visit_events
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP', 'first_visit', 'purchase')
    GROUP BY 1, 2
), measured AS (
    SELECT
        user_pseudo_id, ga_session_id, event_name AS metric_name, metric_id,
        max(finite_value) / if(event_name IN ('LCP', 'TTFB', 'FCP'), 1000, 1) AS metric_value,
        max(ts) AS event_timestamp
    FROM visit_events
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP') AND metric_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM measured JOIN facts USING (user_pseudo_id, ga_session_id)
