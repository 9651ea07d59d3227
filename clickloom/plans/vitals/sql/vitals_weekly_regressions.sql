-- uses: readings
WITH weeks AS (
    SELECT
        metric_name, page_type, date_trunc('week', event_date)::DATE AS week_start, count(*) AS readings,
        quantile_disc(value, 0.75) AS p75
    FROM readings
    GROUP BY ALL
)
SELECT
    w.*,
    coalesce(p.readings, 0) AS previous_readings,
    p.p75 AS previous_p75,
    coalesce(w.readings >= 20 AND p.readings >= 20 AND p.p75 > 0 AND w.p75 > 1.25 * p.p75, false) AS regressed
FROM weeks w
LEFT JOIN weeks p
    ON p.metric_name = w.metric_name AND p.page_type IS NOT DISTINCT
    FROM w.page_type AND p.week_start = w.week_start - 7
