-- uses: flat
SELECT
    event_date,
    (timezone('UTC', loaded_at)::DATE - event_date)::INT AS days_late,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'purchase') AS purchase_count,
    coalesce(sum(usd), 0) AS revenue_usd,
    sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_late) / sum(count(*))
        OVER (PARTITION BY event_date) AS complete_share
FROM flat
WHERE NOT starts_with(table_suffix, 'intraday_')
GROUP BY 1, 2
