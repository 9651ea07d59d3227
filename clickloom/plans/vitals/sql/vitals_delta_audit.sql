-- uses: distinct_reports
SELECT
    metric_name, metric_id, count(*) AS reports, sum(metric_delta) AS delta_sum, max(metric_value) AS max_value,
    last(metric_value ORDER BY reported_at, report_id) AS final_value,
    abs(delta_sum - final_value) <= 0.0000005 AS deltas_add_up, max_value > final_value AS max_overstates
FROM distinct_reports
WHERE metric_id IS NOT NULL AND isfinite(metric_value) AND isfinite(metric_delta)
GROUP BY 1, 2
