-- uses: readings
SELECT metric_name, effective_connection_type, save_data, viewport, count(*) AS readings,
    quantile_disc(value, 0.75) AS p75
FROM (
    SELECT
        metric_name,
        value,
        coalesce(connection_type, 'unknown') AS effective_connection_type,
        coalesce(saver, 'unknown') AS save_data,
        CASE
            WHEN width IS NULL OR width <= 0 THEN 'unknown'
            WHEN width < 768 THEN 'narrow'
            WHEN width < 1200 THEN 'medium'
            ELSE 'wide'
        END AS viewport
    FROM readings
)
GROUP BY metric_name, CUBE (effective_connection_type, save_data, viewport)
