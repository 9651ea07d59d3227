-- All columns but last_updated, which is the time of the run.
-- uses: sessions
WITH details AS (
    SELECT
        user_pseudo_id,
        ga_session_id,
        histogram(event_name) AS counts,
        sum(usd) AS revenue_in_usd,
        max(user_ltv.revenue) AS ltv_revenue,
        max(user_ltv.currency) AS ltv_currency
    FROM session_events
    GROUP BY ALL
), described AS (
    SELECT
        user_pseudo_id, ga_session_id, ts, user_id, customer_group, geo.country, device.web_info.browser,
        device.operating_system, traffic_source.*, param['term'].string_value AS term,
        param['gclid'].string_value AS gclid,
        param['campaign'].string_value AS tagged_campaign, param['source'].string_value AS tagged_source,
        param['medium'].string_value AS tagged_medium,
        if(event_name = 'purchase', param['currency'].string_value, NULL) AS currency,
        if(event_name = 'session_start', page_location, NULL) AS landing,
        if(event_name = 'session_start', page_referrer, NULL) AS referrer,
        if(event_name = 'page_view', page_type, NULL) AS landing_type
    FROM session_events
), firsts AS (
    SELECT user_pseudo_id, ga_session_id, map_from_entries(list((field, earliest))) AS earliest
    FROM (
        SELECT user_pseudo_id, ga_session_id, field, first(content ORDER BY ts, content) AS earliest
        FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (user_pseudo_id, ga_session_id, ts)) INTO NAME field VALUE content)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    user_pseudo_id || '.' || ga_session_id AS unique_session_id,
    user_pseudo_id,
    ga_session_id,
    session_date_pt,
    session_date,
    started AS session_start_timestamp,
    ended AS session_end_timestamp,
    earliest['user_id'] AS user_id,
    list_contains(names, 'first_visit')::BIGINT AS session_first_visit,
    page_views AS session_page_view_count,
    coalesce(counts['view_item_list'], 0)::BIGINT AS session_view_item_list_count,
    coalesce(counts['view_item'], 0)::BIGINT AS session_view_item_count,
    coalesce(counts['select_item'], 0)::BIGINT AS session_select_item_count,
    cart_adds AS session_add_to_cart_count,
    coalesce(counts['view_cart'], 0)::BIGINT AS session_view_cart_count,
    coalesce(counts['begin_checkout'], 0)::BIGINT AS session_begin_checkout_count,
    coalesce(counts['add_customer_info'], 0)::BIGINT AS session_add_customer_info_count,
    coalesce(counts['add_shipping_info'], 0)::BIGINT AS session_add_shipping_info_count,
    coalesce(counts['add_billing_info'], 0)::BIGINT AS session_add_billing_info_count,
    purchases AS session_purchase_count,
    revenue AS session_purchase_revenue,
    earliest['currency'] AS session_purchase_currency,
    revenue_in_usd AS session_purchase_revenue_in_usd,
    device_category AS session_device_category,
    earliest['browser'] AS session_device_browser,
    earliest['operating_system'] AS session_device_operating_system,
    earliest['country'] AS session_country,
    earliest['landing'] AS session_landing_page,
    earliest['landing_type'] AS session_landing_page_type,
    earliest['referrer'] AS session_referrer,
    earliest['tagged_campaign'] AS session_campaign,
    earliest['tagged_source'] AS session_source,
    earliest['tagged_medium'] AS session_medium,
    earliest['term'] AS session_term,
    earliest['gclid'] AS session_gclid,
    engaged AS session_engaged,
    earliest['customer_group'] AS customer_group_name,
    ltv_revenue AS user_ltv_revenue,
    ltv_currency AS user_ltv_currency,
    earliest['name'] AS user_campaign,
    earliest['medium'] AS user_medium,
    earliest['source'] AS user_source
FROM sessions
JOIN details USING (user_pseudo_id, ga_session_id)
LEFT JOIN firsts USING (user_pseudo_id, ga_session_id)
