-- uses: flat
WITH observations AS (
    SELECT user_id, ts, min(customer_group) AS name
    FROM flat
    WHERE user_id IS NOT NULL AND customer_group IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM observations QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id, row_number() OVER account AS version_no, name AS customer_group_name, ts AS valid_from,
    lead(ts) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW account AS (PARTITION BY user_id ORDER BY ts)
