SELECT DISTINCT
    error_id, load_id, timezone('UTC', e.occurred_at) AS occurred_at, user_pseudo_id, page_location, page_type,
    device_category,
    (epoch_us(e.occurred_at) - epoch_us(started_at)) / 1e6 AS seconds_since_load
FROM browser_errors e JOIN page_loads USING (load_id)
WHERE seconds_since_load BETWEEN -60 AND 3600
