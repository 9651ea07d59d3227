-- uses: flat
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_pseudo_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens
    FROM flat
    WHERE user_pseudo_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_pseudo_id ORDER BY ts) AS session_no FROM marked
)
SELECT
    user_pseudo_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_name = 'page_view') AS page_views, count(DISTINCT ga_session_id) AS tagged_ids,
    count(*) - count(ga_session_id) AS untagged_events
FROM numbered
GROUP BY ALL
