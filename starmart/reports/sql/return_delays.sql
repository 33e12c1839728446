with returned as (
    select i.product_id, min(r.created_at::date - o.created_at::date) as days
    from order_items i
    join shop_orders o using (order_id)
    join order_item_refunds r using (order_item_id)
    group by order_item_id, i.product_id
)
select
    product_id,
    count(*) as returned_units,
    count(*) filter (days between 0 and 7) as within_7_days,
    count(*) filter (days between 0 and 30) as within_30_days,
    count(*) filter (days is null or days < 0) as untimed_units,
    avg(days) filter (days >= 0) as average_days
from returned
group by all
