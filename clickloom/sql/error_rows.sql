-- The rows of the error table, with the shard and load time of each.
-- uses: flat
SELECT
    ts AS event_timestamp,
    ts::DATE::TIMESTAMP AS event_date,
    device.web_info.browser AS device_browser,
    device.web_info.browser_version AS device_browser_version,
    device.category AS device_category,
    COLUMNS('^(mobile_.*)$') AS 'device_\1',
    COLUMNS('^(operating_system.*)$') AS 'device_\1',
    page_location,
    page_type,
    param['error_message'].string_value AS error_message,
    error_type,
    param['error_filename'].string_value AS error_filename,
    param['error_lineno'].string_value AS error_lineno,
    param['error_colno'].string_value AS error_colno,
    param['error_object_type'].string_value AS error_object_type,
    table_suffix,
    loaded_at
FROM (SELECT *, device.* FROM flat WHERE event_name = 'exception')
