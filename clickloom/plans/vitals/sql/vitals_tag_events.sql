-- uses: distinct_reports
SELECT
    report_id, metric_name AS event_name, metric_delta AS value, metric_id, metric_value, metric_delta,
    rating AS metric_rating, debug_target, debug_event_type, debug_timing, event_time
FROM distinct_reports
