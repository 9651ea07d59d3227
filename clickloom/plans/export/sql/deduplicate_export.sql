WITH deliveries AS (
    SELECT
        try_strptime(event_date, '%Y%m%d')::DATE AS day,
        event_name,
        starts_with(table_suffix, 'intraday_') AS is_intraday,
        row_number() OVER (
            PARTITION BY event_name, event_timestamp, event_date, user_pseudo_id, event_params ORDER BY is_intraday,
            loaded_at
        ) AS copy_no
    FROM export_events
)
SELECT
    day AS event_date, event_name, count(*) AS input_rows, count(*) FILTER (copy_no = 1) AS kept_rows,
    count(*) FILTER (copy_no > 1) AS removed_rows, count(*) FILTER (copy_no > 1 AND is_intraday) AS removed_intraday,
    max(copy_no) AS max_copies
FROM deliveries
GROUP BY 1, 2
