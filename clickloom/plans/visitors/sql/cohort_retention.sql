-- uses: sessions
WITH cohorts AS (
    SELECT user_pseudo_id, date_trunc('week', min(session_date))::DATE AS cohort_week
    FROM sessions
    WHERE list_contains(names, 'first_visit')
    GROUP BY user_pseudo_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT
    cohort_week,
    ((session_date - cohort_week) // 7)::INT AS weeks_since,
    cohort_size,
    count(DISTINCT user_pseudo_id) AS active_visitors,
    active_visitors / cohort_size AS retention,
    sum(usd) AS revenue_usd
FROM sessions JOIN cohorts USING (user_pseudo_id) JOIN sizes USING (cohort_week)
WHERE session_date >= cohort_week
GROUP BY 1, 2, 3
