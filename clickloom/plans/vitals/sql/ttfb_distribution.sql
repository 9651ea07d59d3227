-- uses: flat
SELECT hundreds * 100 AS ttfb_from_ms, (hundreds + 1) * 100 AS ttfb_to_ms, count(*) AS page_views
FROM (SELECT trunc(param['metric_value'].double_value / 100) + 0.0 AS hundreds FROM flat WHERE event_name = 'TTFB')
WHERE isfinite(hundreds)
GROUP BY hundreds
