-- uses: visit_events
WITH views AS (
    SELECT *, lag(page_path) OVER visit AS came_from, lag(ts) OVER visit AS came_at, lead(ts)
        OVER visit IS NULL AS is_last
    FROM (
        SELECT DISTINCT user_pseudo_id, ga_session_id, ts, page_path
        FROM visit_events
        WHERE event_name = 'page_view' AND page_path IS NOT NULL
    )
    WINDOW visit AS (PARTITION BY user_pseudo_id, ga_session_id ORDER BY ts, page_path)
), steps AS (
    SELECT user_pseudo_id, ga_session_id, came_from AS from_path, page_path AS to_path,
        epoch_us(ts) - epoch_us(came_at) AS wait
    FROM views
    UNION ALL
    SELECT user_pseudo_id, ga_session_id, page_path, NULL, NULL FROM views WHERE is_last
)
SELECT
    from_path, to_path, count(*) AS moves, count(DISTINCT (user_pseudo_id, ga_session_id)) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share, avg(wait) / 1e6 AS avg_seconds
FROM steps
GROUP BY 1, 2
