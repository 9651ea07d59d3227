-- uses: readings
SELECT
    ga_session_id,
    count(*) AS reading_count,
    max(value) FILTER (metric_name = 'LCP') AS worst_lcp,
    list(struct_pack(measured_at, metric_name, metric_id, value) ORDER BY measured_at, metric_name,
        metric_id) AS readings
FROM readings
GROUP BY ga_session_id
