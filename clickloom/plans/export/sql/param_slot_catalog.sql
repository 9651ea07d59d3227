WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no, count(*) OVER (PARTITION BY event_name) AS total FROM export_events
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY row_no, key) AS copies
    FROM (SELECT event_name, event_date, row_no, total, unnest(event_params, recursive := true) FROM numbered)
    WHERE key IS NOT NULL
)
SELECT
    event_name,
    key AS param_key,
    count(*) AS entry_count,
    count(DISTINCT row_no) AS event_count,
    count(DISTINCT row_no) FILTER (copies > 1) AS repeated_key_events,
    count(string_value) AS string_entries,
    count(int_value) AS int_entries,
    count(double_value) AS double_entries,
    count(*) FILTER (string_value IS NULL AND int_value IS NULL AND double_value IS NULL) AS empty_entries,
    event_count / total AS coverage,
    min(try_strptime(event_date, '%Y%m%d'))::DATE AS first_date,
    max(try_strptime(event_date, '%Y%m%d'))::DATE AS last_date
FROM entries
GROUP BY event_name, key, total
