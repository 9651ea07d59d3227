-- uses: readings
SELECT
    page_path,
    count(*) AS readings,
    quantile_disc(value, 0.75) FILTER (metric_name = 'LCP') AS lcp_p75,
    quantile_disc(value, 0.75) FILTER (metric_name = 'INP') AS inp_p75,
    quantile_disc(value, 0.75) FILTER (metric_name = 'CLS') AS cls_p75,
    CASE
        WHEN lcp_p75 > 2500 OR inp_p75 > 200 OR cls_p75 > 0.1 THEN 'fail'
        WHEN lcp_p75 IS NULL OR cls_p75 IS NULL THEN 'incomplete'
        ELSE 'pass'
    END AS verdict
FROM readings
WHERE page_path IS NOT NULL AND metric_name IN ('LCP', 'INP', 'CLS')
GROUP BY page_path
