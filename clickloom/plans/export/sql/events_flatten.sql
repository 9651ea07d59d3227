-- uses: flat
SELECT
    event_name, user_pseudo_id, ts AS event_at, event_date,
    timezone('America/Los_Angeles', timezone('UTC', ts))::DATE AS date_pt,
    ga_session_id, user_pseudo_id || '.' || ga_session_id AS unique_session_id, page_path, page_type,
    engaged AS session_engaged,
    make_timestamp(1000 * if(page_ms BETWEEN -62135596800000 AND 253402300799999, page_ms,
        NULL)::BIGINT) AS page_timestamp,
    target AS debug_target, customer_group AS customer_group_name, device.web_info.browser AS device_browser,
    geo.country
FROM (SELECT *, round(coalesce(param['page_timestamp'].double_value, param['page_timestamp'].int_value)) AS page_ms
    FROM flat)
