-- uses: flat
SELECT device.browser, device.category, device.operating_system_version, count(*) AS page_views
FROM flat
WHERE event_name = 'TTFB' AND param['metric_value'].double_value IS NULL
GROUP BY ALL
