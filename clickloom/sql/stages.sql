-- The shopping stages in order.
SELECT unnest(names) AS stage, generate_subscripts(names, 1)::INT AS stage_no
FROM (
    SELECT [
        'page_view', 'view_item_list', 'view_item', 'select_item', 'add_to_cart', 'view_cart', 'begin_checkout',
        'add_customer_info', 'add_shipping_info', 'add_billing_info', 'purchase'
    ] AS names
)
