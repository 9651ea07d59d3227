-- uses: flat
SELECT DISTINCT
    ts AS event_timestamp, user_pseudo_id, page_location, error_type,
    param['error_filename'].string_value AS error_filename,
    error_text AS error_message, ts::DATE::TIMESTAMP AS event_date
FROM flat
WHERE event_name = 'exception'
