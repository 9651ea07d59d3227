-- uses: flat
WITH orders AS (
    SELECT
        min(event_date) AS order_date, min(param['currency'].string_value) AS currency,
        max(revenue) AS amount, max(usd) AS amount_usd, count(*) AS copies
    FROM flat
    WHERE event_name = 'purchase'
    GROUP BY if(
        param['transaction_id'].string_value <> '',
        [param['transaction_id'].string_value],
        [user_pseudo_id, event_timestamp::VARCHAR]
    )
)
SELECT
    order_date, currency, count(*) AS orders, (sum(copies) - count(*))::BIGINT AS repeat_events,
    coalesce(sum(amount), 0) AS revenue, coalesce(sum(amount_usd), 0) AS revenue_usd, avg(amount_usd) AS avg_order_usd
FROM orders
GROUP BY 1, 2
