-- uses: readings
SELECT
    event_date, metric_name, device_category, count(*) AS readings, avg(value) AS mean_value,
    quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75, quantile_disc(value, 0.95) AS p95
FROM readings
GROUP BY ALL
