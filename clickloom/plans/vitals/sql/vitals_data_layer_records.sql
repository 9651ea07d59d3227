-- uses: distinct_reports
SELECT
    report_id,
    'coreWebVitals' AS event,
    struct_pack(
        name := metric_name, id := metric_id, value := metric_value, delta := metric_delta, rating := rating,
        value_rounded := whole[1], delta_rounded := whole[2], debug_target := debug_target,
        debug_event_type := debug_event_type, debug_timing := debug_timing, event_time := event_time
    ) AS measurement
FROM (
    SELECT
        *,
        [x * if(metric_name = 'CLS', 1000, 1) FOR x IN [metric_value, metric_delta]] AS scaled,
        [try_cast(if(x - trunc(x) = -0.5, trunc(x), round(x)) AS BIGINT) FOR x IN scaled] AS whole
    FROM distinct_reports
)
