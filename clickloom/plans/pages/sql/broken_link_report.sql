-- uses: flat
SELECT
    page_path,
    referrer_path,
    CASE WHEN referrer_path IS NULL THEN 'direct' WHEN hosts[1] = hosts[2] THEN 'internal'
        ELSE 'external' END AS link_kind,
    count(*) AS page_views,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) FILTER (param['campaign'].string_value <> '') AS campaign_views,
    min(ts) AS first_seen_at,
    max(ts) AS last_seen_at
FROM (
    SELECT
        *,
        [
            translate(regexp_extract_all(path, '://[^/:#]*')[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz')
            FOR path IN [page_path, referrer_path]
        ] AS hosts
    FROM flat
    WHERE event_name = 'page_view' AND page_type = '404' AND page_path IS NOT NULL
)
GROUP BY 1, 2, 3
