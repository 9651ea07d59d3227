WITH firsts AS (
    SELECT
        load_id,
        first(metric_value ORDER BY reported_at, report_id) FILTER (metric_name = 'TTFB') AS ttfb,
        first(metric_value ORDER BY reported_at, report_id) FILTER (metric_name = 'FCP') AS fcp,
        first(metric_value ORDER BY reported_at, report_id) FILTER (metric_name = 'LCP') AS lcp
    FROM vitals_reports
    WHERE isfinite(metric_value)
    GROUP BY load_id
)
SELECT
    page_type, device_category, count(*) AS loads, quantile_disc(ttfb, 0.75) AS server_p75,
    quantile_disc(fcp - ttfb, 0.75) AS first_paint_p75, quantile_disc(lcp - fcp, 0.75) AS largest_paint_p75,
    quantile_disc(lcp, 0.75) AS lcp_p75
FROM page_loads JOIN firsts USING (load_id)
WHERE 0 <= ttfb AND ttfb <= fcp AND fcp <= lcp
GROUP BY ALL
