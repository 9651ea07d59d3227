-- uses: flat
SELECT
    date_trunc('hour', ts) AS hour_start,
    device.category AS device_category,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'page_view' AND page_type = '404') AS missing_views,
    count(*) FILTER (event_name = 'exception') AS errors,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT user_pseudo_id) AS visitors
FROM flat
GROUP BY 1, 2
