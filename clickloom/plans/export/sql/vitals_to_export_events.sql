-- uses: distinct_reports
SELECT
    report_id,
    metric_name AS event_name,
    epoch_us(reported_at) AS event_timestamp,
    strftime(timezone('UTC', reported_at) + INTERVAL 10 HOUR, '%Y%m%d') AS event_date,
    user_pseudo_id,
    [
        {'key': p[1], 'value': {'string_value': p[2], 'int_value': p[3], 'double_value': p[4]}}
        FOR p IN [
            ('ga_session_id', NULL::VARCHAR, ga_session_id, NULL::DOUBLE),
            ('page_location', page_location, NULL, NULL),
            ('page_type', page_type, NULL, NULL),
            ('metric_id', metric_id, NULL, NULL),
            ('metric_value', NULL, NULL, metric_value),
            ('metric_delta', NULL, NULL, metric_delta),
            ('metric_rating', rating, NULL, NULL)
        ]
        IF p[2] IS NOT NULL OR p[3] IS NOT NULL OR p[4] IS NOT NULL
    ] AS event_params
FROM distinct_reports LEFT JOIN page_loads USING (load_id)
