-- uses: flat
SELECT *, errors_per_1000_views
    / nullif(1000 * sum(errors) OVER () / nullif(sum(page_views) OVER (), 0), 0) AS rate_ratio
FROM (
    SELECT
        device.web_info.browser,
        device.web_info.browser_version,
        device.operating_system,
        count(*) FILTER (event_name = 'page_view') AS page_views,
        count(*) FILTER (event_name = 'exception') AS errors,
        count(*) FILTER (event_name = 'exception' AND error_type = 'javascript') AS script_errors,
        1000 * errors / nullif(page_views, 0) AS errors_per_1000_views
    FROM flat
    WHERE event_name IN ('page_view', 'exception')
    GROUP BY 1, 2, 3
)
