-- uses: flat
WITH exceptions AS (
    SELECT error_type, ts::DATE AS error_date FROM flat WHERE event_name = 'exception'
), days AS (
    SELECT t.error_type, c.error_date, count(e.error_date) AS errors
    FROM (SELECT DISTINCT error_type FROM exceptions) t
    JOIN (SELECT unnest(generate_series(min(error_date), max(error_date), INTERVAL 1 DAY))::DATE AS error_date
        FROM exceptions) c
        ON true
    LEFT JOIN exceptions e ON e.error_type IS NOT DISTINCT FROM t.error_type AND e.error_date = c.error_date
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER recent = 7, avg(errors) OVER recent, NULL) AS baseline_mean,
    if(count(*) OVER recent = 7, stddev_pop(errors) OVER recent, NULL) AS baseline_stddev,
    coalesce(errors >= 10 AND errors - baseline_mean > 3 * baseline_stddev + 1e-9, false) AS is_spike
FROM days
WINDOW recent AS (PARTITION BY error_type ORDER BY error_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
