-- uses: visit_events, stages
WITH moments AS (
    SELECT user_pseudo_id, ga_session_id, ts AS error_at, count(*) AS errors
    FROM visit_events
    WHERE event_name = 'exception'
    GROUP BY ALL
)
SELECT m.*, a.event_name AS action_name, a.page_location AS action_page, (epoch_us(error_at) - epoch_us(a.ts))
    / 1e6 AS seconds_before
FROM moments m
LEFT JOIN (visit_events JOIN stages ON event_name = stage) a
    ON a.user_pseudo_id = m.user_pseudo_id AND a.ga_session_id = m.ga_session_id
    AND a.ts BETWEEN error_at - INTERVAL 30 MINUTE AND error_at
QUALIFY row_number() OVER (
    PARTITION BY m.user_pseudo_id, m.ga_session_id, error_at ORDER BY a.ts DESC, a.stage_no DESC,
    a.page_location NULLS LAST
) = 1
