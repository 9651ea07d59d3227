-- uses: visit_events
WITH RECURSIVE steps (step_no, step_name) AS (
    VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'add_shipping_info'),
    (5, 'add_billing_info'),
        (6, 'purchase')
), step_events AS (
    SELECT user_pseudo_id, ga_session_id, ts, step_no FROM visit_events JOIN steps ON event_name = step_name
), reached AS (
    SELECT user_pseudo_id, ga_session_id, step_no, min(ts) AS ts, NULL::DOUBLE AS wait
    FROM step_events
    WHERE step_no = 1
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT e.user_pseudo_id, e.ga_session_id, e.step_no, min(e.ts), min(epoch_us(e.ts) - epoch_us(r.ts)) / 1e6
    FROM reached r JOIN step_events e USING (user_pseudo_id, ga_session_id)
    WHERE e.step_no = r.step_no + 1 AND e.ts >= r.ts
    GROUP BY 1, 2, 3
)
SELECT
    step_no,
    step_name,
    count(ts) AS visits,
    lag(count(ts)) OVER (ORDER BY step_no) - count(ts) AS dropped,
    quantile_disc(wait, 0.5) AS median_seconds
FROM steps LEFT JOIN reached USING (step_no)
GROUP BY step_no, step_name
