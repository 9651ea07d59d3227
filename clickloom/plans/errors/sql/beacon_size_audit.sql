SELECT
    timezone('UTC', occurred_at)::DATE AS call_date,
    page_type,
    count(*) AS beacons,
    count(*) FILTER (body_size > 16384) AS oversized,
    sum(coalesce(body_size, 0))::BIGINT AS total_size,
    max(coalesce(body_size, 0)) AS max_size,
    count(DISTINCT load_id) FILTER (body_size > 16384) AS affected_loads
FROM (SELECT DISTINCT * FROM browser_calls WHERE transport = 'beacon') LEFT JOIN page_loads USING (load_id)
GROUP BY 1, 2
