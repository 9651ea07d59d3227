-- uses: sessions
SELECT
    (3 - grouping(medium) - grouping(source) - grouping(campaign))::INT AS depth,
    medium,
    source,
    campaign,
    count(*) AS sessions,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) FILTER (purchases > 0) AS buying_sessions,
    buying_sessions / count(*) AS conversion_rate,
    sum(usd) AS revenue_usd
FROM sessions
GROUP BY ROLLUP (medium, source, campaign)
