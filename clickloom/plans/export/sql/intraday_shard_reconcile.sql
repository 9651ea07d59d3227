WITH kinds AS (
    SELECT
        event_name,
        if(starts_with(table_suffix, 'intraday_'), 'intraday', 'daily') AS kind,
        if(kind = 'intraday', table_suffix[10:], table_suffix) AS shard_day,
        min(kind) OVER (PARTITION BY shard_day) AS kept_from
    FROM export_events
)
SELECT
    shard_day, event_name, kept_from, count(*) FILTER (kind = kept_from) AS kept_events,
    count(*) FILTER (kind <> kept_from) AS dropped_events
FROM kinds
GROUP BY 1, 2, 3
