-- uses: requests
SELECT
    array_to_string(
        list_transform(
            string_split(regexp_extract(request_url, '^[^?#]*'), '/'),
            lambda part, i: if(i > 1 AND regexp_full_match(part, '[0-9]+'), ':id', part)
        ),
        '/'
    ) AS endpoint,
    count(*) AS requests,
    count(*) FILTER (requests.unanswered) AS unanswered,
    count(*) FILTER (NOT requests.unanswered AND status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (NOT requests.unanswered AND status >= 500) AS server_errors,
    count(*) FILTER (failed) / count(*) AS failure_rate,
    count(DISTINCT load_id) FILTER (failed) AS failing_loads
FROM requests
GROUP BY 1
