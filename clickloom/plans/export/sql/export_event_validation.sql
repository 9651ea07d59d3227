-- uses: flat
WITH checked AS (
    SELECT
        table_suffix,
        [p.key FOR p IN event_params IF p.key IS NOT NULL] AS param_keys,
        [p.key FOR p IN user_properties IF p.key IS NOT NULL] AS property_keys,
        concat_ws(
            ',',
            if(event_date IS NULL OR year(ts) NOT BETWEEN 1 AND 9999, 'date', NULL),
            if(list_unique(param_keys) < len(param_keys) OR list_unique(property_keys) < len(property_keys),
                'repeated_key', NULL),
            if(list_contains(param_keys, 'ga_session_id') AND ga_session_id IS NULL, 'session_id', NULL),
            if(flag.int_value IS NULL AND flag.double_value IS NULL
                AND NOT regexp_full_match(flag.string_value, '-?[0-9]+([.][0-9]+)?'), 'engaged', NULL),
            if(event_name IN ('LCP', 'FID', 'CLS', 'TTFB', 'FCP', 'INP')
                AND (metric_id IS NULL OR finite_value IS NULL), 'vital', NULL)
        ) AS found
    FROM (SELECT *, param['session_engaged'] AS flag FROM flat)
)
SELECT
    table_suffix,
    if(found = '', 'none', found) AS faults,
    if(found = '', 'published', 'quarantined') AS destination,
    count(*) AS event_count
FROM checked
GROUP BY ALL
