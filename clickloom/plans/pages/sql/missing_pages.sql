-- uses: flat
SELECT
    ts AS event_timestamp, ts::DATE::TIMESTAMP AS event_date, param['source'].string_value AS source,
    param['medium'].string_value AS medium, param['campaign'].string_value AS campaign, page_location, page_type,
    page_referrer
FROM flat
WHERE event_name = 'page_view'
