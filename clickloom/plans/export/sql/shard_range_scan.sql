SELECT
    scan_name, table_suffix, count(*) AS event_count, sum(coalesce(len(event_params), 0))::BIGINT AS param_count,
    make_timestamp(min(event_timestamp)) AS first_event_at, make_timestamp(max(event_timestamp)) AS last_event_at
FROM export_events
JOIN (VALUES ('all', NULL), ('through_today', '20240331'), ('through_yesterday', '20240330')) scans (scan_name,
    last_shard)
    ON last_shard IS NULL OR table_suffix BETWEEN '20240325' AND last_shard
GROUP BY ALL
