-- uses: distinct_reports
SELECT
    metric_name,
    metric_id,
    load_id,
    timezone('UTC', reported_at) AS reported_at,
    metric_value,
    coalesce(
        MAP {'good': 'Good', 'ni': 'Needs Improvement', 'needs-improvement': 'Needs Improvement',
            'poor': 'Poor'}[rating], rating
    ) AS metric_status,
    count(*) OVER instance AS reports
FROM distinct_reports
WHERE metric_id IS NOT NULL AND isfinite(metric_value)
WINDOW instance AS (PARTITION BY metric_name, metric_id)
QUALIFY row_number() OVER (instance ORDER BY reported_at DESC, report_id DESC) = 1
