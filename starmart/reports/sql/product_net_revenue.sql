with lines as (
    select
        strftime(o.created_at, '%Y-%m') as order_month,
        i.product_id,
        coalesce(i.price_usd, 0) as price,
        exists (select 1 from order_item_refunds r where r.order_item_id = i.order_item_id) as back
    from order_items i
    join shop_orders o using (order_id)
)
select
    order_month,
    product_id,
    count(*) as units,
    count(*) filter (back) as returned_units,
    sum(price) as gross_revenue,
    sum(if(back, price, 0)) as returned_revenue,
    gross_revenue - returned_revenue as net_revenue,
    returned_units / units as return_rate
from lines
group by order_month, product_id
