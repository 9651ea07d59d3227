-- uses: readings
WITH rated AS (
    SELECT
        metric_name,
        unnest(['country', 'browser', 'os', 'page_type']) AS dimension,
        unnest([country, browser, os, page_type]) AS segment,
        CASE
            WHEN list_contains(ratings, 'poor') THEN 'poor'
            WHEN list_has_any(ratings, ['ni', 'needs-improvement']) THEN 'middling'
            WHEN list_contains(ratings, 'good') THEN 'good'
        END AS worst
    FROM readings
)
SELECT
    metric_name, dimension, segment, count(*) AS readings, count(*) FILTER (worst = 'good') AS good,
    count(*) FILTER (worst = 'middling') AS needs_improvement, count(*) FILTER (worst = 'poor') AS poor,
    count(*) - count(worst) AS unrated, good / nullif(count(worst), 0) AS good_share
FROM rated
GROUP BY 1, 2, 3
