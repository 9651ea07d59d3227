-- uses: readings
WITH blamed AS (
    SELECT
        r.metric_name, r.metric_id, r.ga_session_id, r.value,
        list_has_any(r.ratings, ['poor', 'ni', 'needs-improvement']) AS bad,
        min(e.target) AS debug_target, min(e.page_type) AS page_type
    FROM readings r
    JOIN flat e
        ON e.event_name = r.metric_name AND e.metric_id = r.metric_id AND e.ga_session_id = r.ga_session_id
        AND e.finite_value = r.value
    GROUP BY ALL
), elements AS (
    SELECT
        metric_name, page_type, debug_target, count(*) FILTER (bad) AS bad_readings, count(*) AS readings,
        max(value) AS max_value
    FROM blamed
    WHERE debug_target NOT IN ('', '(not set)')
    GROUP BY ALL
)
SELECT
    metric_name,
    page_type,
    (row_number() OVER (PARTITION BY metric_name, page_type ORDER BY bad_readings DESC, debug_target))::INT AS rank_no,
    debug_target,
    bad_readings,
    readings,
    max_value
FROM elements
WHERE bad_readings > 0
QUALIFY rank_no <= 10
