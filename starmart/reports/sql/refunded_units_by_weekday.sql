with refunded as (
    select *
    from (select distinct * from order_item_refunds)
    semi join shop_orders using (order_id)
    semi join order_items using (order_id, product_id)
    where date_trunc('month', created_at) = date '2024-06-01'
)
select dayname(created_at) as day_of_week, sum(items_returned)::bigint as total_returns
from refunded
group by day_of_week
order by min(isodow(created_at))
