-- uses: requests
SELECT
    call_id, 'network' AS error_type, message AS error_message, request_url AS error_filename,
    'Fetch Error: ' || coalesce(message, 'undefined') AS description, false AS fatal
FROM requests
WHERE transport = 'fetch' AND unanswered
UNION
SELECT
    call_id, 'network', status::VARCHAR, response_url,
    if(transport = 'xhr', 'XMLHttpRequest', 'Fetch') || ' Response: ' || status || ': ' || coalesce(response_url,
        'undefined'),
    false
FROM requests
WHERE failed AND NOT (transport = 'fetch' AND unanswered)
UNION
SELECT call_id, 'console', coalesce(message, 'undefined'), NULL, 'Console: ' || coalesce(message, 'undefined'), false
FROM browser_calls
WHERE transport = 'console'
