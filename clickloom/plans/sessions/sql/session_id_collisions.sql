-- uses: visit_events
SELECT
    ga_session_id,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_visit') AS new_visitors,
    count(*) FILTER (event_name IN ('LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP')) AS vitals_events,
    new_visitors > 0 AND new_visitors < visitors AS mixes_user_types
FROM visit_events
GROUP BY ga_session_id
HAVING visitors >= 2
