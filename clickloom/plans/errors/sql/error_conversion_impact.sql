-- uses: visit_events
WITH starts AS (
    SELECT user_pseudo_id, ga_session_id, min(ts) AS started FROM visit_events WHERE event_name = 'begin_checkout'
    GROUP BY ALL
), checkouts AS (
    SELECT user_pseudo_id, ga_session_id, started, min(ts)
        FILTER (event_name = 'purchase' AND ts >= started) AS completed
    FROM starts JOIN visit_events USING (user_pseudo_id, ga_session_id)
    GROUP BY ALL
), hits AS (
    SELECT DISTINCT user_pseudo_id, ga_session_id, completed, error_type
    FROM checkouts JOIN visit_events USING (user_pseudo_id, ga_session_id)
    WHERE event_name = 'exception' AND ts >= started AND (completed IS NULL OR ts <= completed)
)
SELECT
    error_type,
    count(*) AS hit_checkouts,
    count(completed) AS hit_completed,
    all_checkouts - hit_checkouts AS other_checkouts,
    all_completed - hit_completed AS other_completed,
    hit_completed / hit_checkouts AS hit_rate,
    other_completed / nullif(other_checkouts, 0) AS other_rate
FROM hits, (SELECT count(*) AS all_checkouts, count(completed) AS all_completed FROM checkouts)
GROUP BY error_type, all_checkouts, all_completed
