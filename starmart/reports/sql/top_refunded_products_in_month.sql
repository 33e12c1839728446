with refunded as (
    select *
    from (select distinct * from order_item_refunds)
    semi join shop_orders using (order_id)
    semi join order_items using (order_id, product_id)
    where date_trunc('month', created_at) = date '2024-06-01'
)
select product_name, sum(items_returned)::bigint as total_items_returned
from refunded
join (select distinct * from products) using (product_id)
group by all
order by total_items_returned desc nulls last, product_name nulls first
limit 2
