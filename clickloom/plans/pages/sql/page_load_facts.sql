-- uses: requests
WITH vitals AS (SELECT load_id, metric_name AS name, metric_value FROM vitals_reports WHERE isfinite(metric_value))
SELECT
    load_id, started_at, user_pseudo_id, ga_session_id, page_location, page_type, device_category,
    (SELECT max(metric_value) FROM vitals WHERE load_id = l.load_id AND name = 'LCP') AS lcp,
    (SELECT max(metric_value) FROM vitals WHERE load_id = l.load_id AND name = 'FID') AS fid,
    (SELECT max(metric_value) FROM vitals WHERE load_id = l.load_id AND name = 'CLS') AS cls,
    (SELECT max(metric_value) FROM vitals WHERE load_id = l.load_id AND name = 'TTFB') AS ttfb,
    (SELECT max(metric_value) FROM vitals WHERE load_id = l.load_id AND name = 'FCP') AS fcp,
    (SELECT max(metric_value) FROM vitals WHERE load_id = l.load_id AND name = 'INP') AS inp,
    (SELECT count(DISTINCT error_id) FROM browser_errors WHERE load_id = l.load_id AND node_name <> '')
        AS resource_errors,
    (SELECT count(DISTINCT error_id) FROM browser_errors WHERE load_id = l.load_id AND coalesce(node_name, '') = '')
        AS script_errors,
    (SELECT count(DISTINCT call_id) FROM browser_calls WHERE load_id = l.load_id AND transport = 'console')
        AS console_errors,
    (SELECT count(*) FROM requests WHERE load_id = l.load_id) AS requests,
    (SELECT count(*) FROM requests WHERE load_id = l.load_id AND failed) AS failed_requests
FROM page_loads l
