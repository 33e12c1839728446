select
    (select min(created_at) from shop_orders) as earliest_order,
    (select max(created_at) from shop_orders) as latest_order,
    (select min(created_at::date) from order_items) as earliest_return,
    (select max(created_at::date) from order_items) as latest_return
