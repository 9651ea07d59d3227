-- uses: flat
WITH errors AS (
    SELECT
        *,
        loaded_at <= TIMESTAMPTZ '2024-03-27 22:00:00+00' AS is_early,
        [
            coalesce(param[name].string_value, param[name].int_value::VARCHAR)
            FOR name IN ['page_location', 'error_type', 'error_filename', 'error_lineno']
        ] AS texts
    FROM flat
    WHERE event_name = 'exception'
), marked AS (
    SELECT max(ts)::DATE - 2 AS mark FROM errors WHERE is_early
)
SELECT DISTINCT ON (1, 2, 3)
    ts AS event_timestamp,
    error_text AS error_message,
    texts[1] AS page_location,
    texts[2] AS error_type,
    texts[3] AS error_filename,
    texts[4] AS error_lineno,
    if(is_early, TIMESTAMP '2024-03-27 22:00:00', TIMESTAMP '2024-03-31 22:00:00') AS last_updated
FROM errors, marked
WHERE is_early OR mark IS NULL OR table_suffix BETWEEN strftime(mark, '%Y%m%d') AND '20240330'
-- Of an error's events in one run, the least row is stored, with nulls first.
ORDER BY last_updated, [
    coalesce('+' || detail, '')
    FOR detail IN [
        device.web_info.browser, device.web_info.browser_version, device.category, device.mobile_marketing_name,
        device.mobile_brand_name, device.mobile_model_name, device.operating_system, device.operating_system_version,
        page_type, texts[2], texts[3], texts[4]
    ]
]
