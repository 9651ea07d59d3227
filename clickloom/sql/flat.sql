-- Every event with its parameters as columns.
SELECT
    * EXCLUDE (event_date, first_values),
    make_timestamp(event_timestamp) AS ts,
    try_strptime(event_date, '%Y%m%d')::DATE AS event_date,
    first_values['ga_session_id'].int_value AS ga_session_id,
    first_values['page_location'].string_value AS page_location,
    first_values['page_referrer'].string_value AS page_referrer,
    nullif(regexp_extract(page_location, '^[^?]*'), '') AS page_path,
    nullif(regexp_extract(page_referrer, '^[^?]*'), '') AS referrer_path,
    coalesce(first_values['page_type'].string_value, first_values['page_type'].int_value::VARCHAR) AS page_type,
    coalesce(
        first_values['session_engaged'].double_value,
        first_values['session_engaged'].int_value,
        try_cast(first_values['session_engaged'].string_value AS DECIMAL(38, 9))::DOUBLE
    ) AS engaged,
    first_values['metric_id'].string_value AS metric_id,
    coalesce(first_values['metric_value'].double_value, first_values['metric_value'].int_value) AS raw_value,
    if(isfinite(raw_value), raw_value, NULL) AS finite_value,
    first_values['metric_rating'].string_value AS rating,
    first_values['debug_target'].string_value || coalesce(first_values['debug_target2'].string_value, '') AS target,
    first_values['error_type'].string_value AS error_type,
    coalesce(first_values['error_message'].string_value,
        first_values['error_message'].int_value::VARCHAR) AS error_text,
    list_filter(user_properties, lambda p: p.key = 'customer_group_name')[1].value.string_value AS customer_group,
    ecommerce.purchase_revenue AS revenue,
    ecommerce.purchase_revenue_in_usd AS usd,
    first_values AS param
FROM (
    SELECT
        *,
        map_from_entries(list_filter(
            event_params, lambda p, i: p.key IS NOT NULL AND list_position([q.key FOR q IN event_params], p.key) = i
        )) AS first_values
    FROM export_events
)
