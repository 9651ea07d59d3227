-- uses: requests
SELECT
    time_bucket(INTERVAL 15 MINUTE, timezone('UTC', occurred_at)) - to_minutes(15 * back) AS window_start,
    window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS requests,
    count(*) FILTER (failed) AS failures,
    failures / count(*) AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM requests)
GROUP BY 1
HAVING failures >= 3 AND 4 * failures >= count(*)
