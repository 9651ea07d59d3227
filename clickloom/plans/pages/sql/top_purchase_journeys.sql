-- uses: visit_events
WITH views AS (
    SELECT DISTINCT user_pseudo_id, ga_session_id, ts, coalesce(page_type, '(not set)') AS kind
    FROM visit_events
    QUALIFY event_name = 'page_view'
        AND ts <= min(ts) FILTER (event_name = 'purchase') OVER (PARTITION BY user_pseudo_id, ga_session_id)
), merged AS (
    SELECT * FROM views
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY ts, kind)
), journeys AS (
    SELECT string_agg(kind, ' > ' ORDER BY ts, kind) AS journey FROM merged GROUP BY user_pseudo_id, ga_session_id
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, journey))::INT AS rank_no, journey, count(*) AS visits,
    count(*) / sum(count(*)) OVER () AS share
FROM journeys
GROUP BY journey
QUALIFY rank_no <= 100
