-- All columns but last_updated, which is the time of the run.
-- uses: flat
WITH events AS (
    SELECT
        *,
        first(event_name) OVER (PARTITION BY ga_session_id, metric_id ORDER BY ts, event_name) AS group_name,
        param['call_timestamp'].int_value AS call_ms,
        round(coalesce(param['page_timestamp'].double_value, param['page_timestamp'].int_value)) AS page_ms,
        param['debug_target'].string_value AS head,
        param['debug_target2'].string_value AS rest
    FROM flat
    WHERE event_name IN ('LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP', 'first_visit', 'purchase')
), labels AS (
    SELECT
        ga_session_id,
        if(bool_or(group_name = 'first_visit'), 'New user', 'Returning user') AS user_type,
        if(bool_or(engaged > 0), 'Engaged', 'Not engaged') AS session_engagement
    FROM events
    GROUP BY ga_session_id
)
SELECT
    ga_session_id,
    user_type,
    session_engagement,
    min(geo.country) AS country,
    make_timestamp(1000 * min(call_ms) FILTER (call_ms BETWEEN -62135596800000 AND 253402300799999)) AS call_timestamp,
    min(param['call_sequence'].int_value) AS call_sequence,
    make_timestamp(1000 * (min(page_ms)
        FILTER (page_ms BETWEEN -62135596800000 AND 253402300799999))::BIGINT) AS page_timestamp,
    min(device.category) AS device_category,
    min(device.operating_system) AS device_os,
    min(events.traffic_source.medium) AS traffic_medium,
    min(events.traffic_source.name) AS traffic_name,
    min(events.traffic_source.source) AS traffic_source,
    first(page_path ORDER BY page_path IS NULL, page_location) AS page_path,
    coalesce(min(head || rest), min(head) || coalesce(min(rest), '')) AS debug_target,
    max(ts) AS event_timestamp,
    max(event_date) AS event_date,
    metric_id,
    max(raw_value) / if(group_name IN ('LCP', 'TTFB', 'FCP'), 1000, 1) AS metric_value,
    min(user_pseudo_id) AS user_pseudo_id,
    sum(revenue) AS session_revenue,
    first(rating ORDER BY rating IS NULL, raw_value DESC, rating DESC) AS metric_rating,
    first(events.page_location ORDER BY events.page_path IS NULL, events.page_location) AS page_location,
    min(page_type) AS page_type,
    min(geo.continent) AS continent,
    min(geo.region) AS region,
    min(device.web_info.browser) AS device_browser,
    min(param['effective_connection_type'].string_value) AS effective_connection_type,
    min(param['save_data'].string_value) AS save_data,
    min(param['width'].int_value) AS width,
    min(param['height'].int_value) AS height,
    group_name AS metric_name,
    coalesce(
        MAP {'good': 'Good', 'ni': 'Needs Improvement', 'needs-improvement': 'Needs Improvement',
            'poor': 'Poor'}[metric_rating],
        metric_rating
    ) AS metric_status
FROM events JOIN labels USING (ga_session_id)
WHERE group_name NOT IN ('first_visit', 'purchase')
GROUP BY ga_session_id, metric_id, group_name, user_type, session_engagement
