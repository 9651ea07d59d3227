WITH kinds AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN node_name <> '' THEN NULL
            WHEN message_text <> '' THEN 'Message'
            WHEN error_event IS NULL THEN 'Unknown'
            WHEN error_event.filename <> '' THEN 'Event'
            WHEN original_event IS NOT NULL THEN 'Intercepted Event'
            ELSE 'Object'
        END AS kind,
        if(kind IN ('Event', 'Intercepted Event', 'Object'), error_event, NULL) AS own,
        if(kind = 'Intercepted Event', original_event, own) AS fallback,
        if(own IS NULL, NULL, json_merge_patch('{}', to_json(own))::VARCHAR) AS dump
    FROM browser_errors
), records AS (
    SELECT
        error_id,
        if(kind IS NULL, 'network', 'javascript') AS error_type,
        coalesce(kind, node_name) AS error_object_type,
        CASE
            WHEN kind IS NULL THEN 'Load ' || node_name || ' tag error'
            WHEN kind = 'Message' THEN message_text
            WHEN kind = 'Unknown' THEN 'Unknown'
            WHEN kind = 'Object' THEN dump
            ELSE coalesce(nullif(own.message, ''), fallback.message)
        END AS error_message,
        if(kind IS NULL, coalesce(nullif(src, ''), href),
            coalesce(nullif(own.filename, ''), fallback.filename)) AS error_filename,
        coalesce(nullif(own.lineno, 0), fallback.lineno) AS error_lineno,
        coalesce(nullif(own.colno, 0), fallback.colno) AS error_colno,
        coalesce(nullif(own.error, ''), fallback.error) AS error_error,
        dump AS error_data
    FROM kinds
)
SELECT
    *,
    if(
        error_type = 'network',
        concat(error_message, ' ' || nullif(error_filename, '')),
        concat(
            'Javascript',
            ': ' || nullif(error_filename, ''),
            ': L' || nullif(error_lineno, 0) || coalesce(' C' || nullif(error_colno, 0), ''),
            ': ' || nullif(error_message, '')
        )
    ) AS description,
    false AS fatal
FROM records
