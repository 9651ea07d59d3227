-- uses: refreshed_sessions, sessions
SELECT
    user_pseudo_id,
    ga_session_id,
    CASE
        WHEN count(s.started) = 0 THEN 'missing'
        WHEN count(r.started) = 0 THEN 'extra'
        WHEN count(s.started) > 1 THEN 'split'
        WHEN bool_or((s.started, s.ended, s.page_views, s.purchases) <> (r.started, r.ended, r.page_views, r.purchases))
            THEN 'stale'
    END AS drift,
    count(s.started) AS stored_rows,
    coalesce(sum(s.page_views), 0)::BIGINT AS stored_page_views,
    coalesce(max(r.page_views), 0) AS rebuilt_page_views
FROM refreshed_sessions s FULL JOIN sessions r USING (user_pseudo_id, ga_session_id)
GROUP BY 1, 2
HAVING drift IS NOT NULL
