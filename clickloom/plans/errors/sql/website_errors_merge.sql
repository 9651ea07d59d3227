-- uses: error_rows
WITH first_load AS (
    SELECT * FROM error_rows WHERE loaded_at <= TIMESTAMPTZ '2024-03-27 22:00:00+00'
), marked AS (
    SELECT max(event_date) - INTERVAL 2 DAY AS mark FROM first_load
)
SELECT TIMESTAMP '2024-03-27 22:00:00' AS last_updated, * EXCLUDE (table_suffix, loaded_at) FROM first_load
UNION ALL
SELECT TIMESTAMP '2024-03-31 22:00:00', e.* EXCLUDE (table_suffix, loaded_at)
FROM error_rows e, marked
WHERE (mark IS NULL OR table_suffix BETWEEN strftime(mark, '%Y%m%d') AND '20240330')
    AND NOT EXISTS (
        FROM first_load f
        WHERE e.event_date > mark
            AND f.event_timestamp = e.event_timestamp AND f.error_message = e.error_message
            AND f.page_location = e.page_location
    )
