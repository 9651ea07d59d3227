-- One row per metric reading.
-- uses: flat
SELECT
    event_name AS metric_name,
    metric_id,
    ga_session_id,
    max(finite_value) AS value,
    max(event_date) AS event_date,
    max(ts) AS measured_at,
    list(rating) AS ratings,
    min(device.category) AS device_category,
    min(geo.country) AS country,
    min(device.web_info.browser) AS browser,
    min(device.operating_system) AS os,
    min(page_type) AS page_type,
    min(page_path) AS page_path,
    min(param['effective_connection_type'].string_value) AS connection_type,
    min(param['save_data'].string_value) AS saver,
    min(param['width'].int_value) AS width
FROM flat
WHERE event_name IN ('LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP') AND metric_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY event_name, metric_id, ga_session_id
HAVING max(finite_value) IS NOT NULL
