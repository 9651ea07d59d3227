-- uses: visit_events
WITH visits AS (
    SELECT
        min(device.web_info.browser) AS browser,
        list(event_name) FILTER (finite_value IS NOT NULL) AS measured,
        unnest(['LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP']) AS metric_name
    FROM visit_events
    WHERE event_name IN ('page_view', 'LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP')
    GROUP BY user_pseudo_id, ga_session_id
    HAVING bool_or(event_name = 'page_view')
)
SELECT
    browser,
    metric_name,
    count(*) AS visits,
    count(*) FILTER (list_contains(measured, metric_name)) AS measured_visits,
    measured_visits / count(*) AS coverage
FROM visits
GROUP BY browser, metric_name
