-- uses: flat
SELECT
    error_type,
    coalesce(
        trim(regexp_replace(regexp_replace(param['error_message'].string_value, '[0-9]+', '#', 'g'), '[[:space:]]+',
            ' ', 'g'), ' '),
        error_text
    ) AS message_pattern,
    nullif(regexp_extract(param['error_filename'].string_value, '^[^?]*'), '') AS script_path,
    count(*) AS occurrences,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(DISTINCT event_date) AS active_days,
    min(ts) AS first_seen_at,
    max(ts) AS last_seen_at,
    min(ts) >= max(max(ts)) OVER () - INTERVAL 168 HOUR AS is_new
FROM flat
WHERE event_name = 'exception'
GROUP BY 1, 2, 3
