-- The sessions table after a first load on 27 March and a refresh on 31 March.
-- uses: session_events
WITH first_load AS (
    SELECT
        user_pseudo_id, ga_session_id, min(event_date) AS session_date, min(ts) AS started, max(ts) AS ended,
        count(*) FILTER (event_name = 'page_view') AS page_views, count(*)
            FILTER (event_name = 'purchase') AS purchases,
        sum(revenue) AS revenue, TIMESTAMP '2024-03-27 22:00:00' AS last_updated
    FROM session_events
    WHERE loaded_at <= TIMESTAMPTZ '2024-03-27 22:00:00+00'
    GROUP BY user_pseudo_id, ga_session_id
    HAVING page_views > 0
), cut AS (
    SELECT max(session_date) - 2 AS cut_date FROM first_load
)
SELECT first_load.* FROM first_load, cut WHERE session_date < cut_date
UNION ALL
SELECT
    user_pseudo_id, ga_session_id, min(event_date), min(ts), max(ts),
    count(*) FILTER (event_name = 'page_view') AS page_views, count(*) FILTER (event_name = 'purchase'),
    sum(revenue), TIMESTAMP '2024-03-31 22:00:00'
FROM session_events, cut
WHERE cut_date IS NULL OR table_suffix BETWEEN strftime(cut_date, '%Y%m%d') AND '20240331'
GROUP BY user_pseudo_id, ga_session_id
HAVING page_views > 0
