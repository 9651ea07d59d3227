-- uses: sessions
WITH touches AS (
    SELECT
        t.medium,
        b.usd,
        count(*) OVER purchase AS touch_count,
        row_number() OVER (purchase ORDER BY t.started, t.ga_session_id) = 1 AS is_first,
        row_number() OVER (purchase ORDER BY t.medium = '(none)', t.started DESC, t.ga_session_id DESC) = 1 AS is_last
    FROM sessions b JOIN sessions t USING (user_pseudo_id)
    WHERE b.purchases > 0
        AND (t.started, t.ga_session_id) <= (b.started, b.ga_session_id)
        AND t.started >= b.started - INTERVAL 720 HOUR
    WINDOW purchase AS (PARTITION BY user_pseudo_id, b.ga_session_id)
)
SELECT
    medium,
    sum(if(is_first, usd, 0)) AS first_touch_usd,
    sum(if(is_last, usd, 0)) AS last_non_direct_usd,
    sum(usd / touch_count) AS linear_usd
FROM touches
GROUP BY medium
