WITH RECURSIVE logins AS (
    SELECT DISTINCT user_pseudo_id AS browser, nullif(user_id, '') AS account
    FROM export_events
    WHERE user_pseudo_id IS NOT NULL
), connected (origin, browser) AS (
    SELECT browser, browser FROM logins
    UNION
    SELECT c.origin, b.browser FROM connected c JOIN logins a USING (browser) JOIN logins b USING (account)
)
SELECT
    origin AS user_pseudo_id, min(browser) AS person_id, count(DISTINCT browser) AS browsers,
    count(DISTINCT account) AS accounts
FROM connected JOIN logins USING (browser)
GROUP BY origin
