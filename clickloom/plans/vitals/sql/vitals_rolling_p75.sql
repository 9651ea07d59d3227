-- uses: readings
SELECT d.metric_name, d.page_type, d.event_date AS window_end, count(*) AS readings, quantile_disc(r.value, 0.75) AS p75
FROM (SELECT DISTINCT metric_name, page_type, event_date FROM readings) d
JOIN readings r
    ON r.metric_name = d.metric_name
    AND r.page_type IS NOT DISTINCT FROM d.page_type
    AND r.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY ALL
