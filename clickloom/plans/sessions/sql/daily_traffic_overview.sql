-- uses: sessions
SELECT
    session_date,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) FILTER (list_contains(names, 'first_visit')) AS new_sessions,
    count(*) FILTER (engaged) AS engaged_sessions,
    sum(page_views)::BIGINT AS page_views,
    sum(purchases)::BIGINT AS purchases,
    sum(usd) AS revenue_usd,
    avg(epoch_us(ended) - epoch_us(started)) / 1e6 AS avg_duration_seconds
FROM sessions
GROUP BY session_date
