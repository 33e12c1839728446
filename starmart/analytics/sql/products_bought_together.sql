with baskets as (
    select order_id, product_id, count(*) over (partition by product_id) as orders
    from order_items
    where order_id is not null and product_id is not null
    group by order_id, product_id
)
select
    a.product_id as product_a,
    b.product_id as product_b,
    count(*) as orders_both,
    a.orders as orders_a,
    b.orders as orders_b,
    count(*) * (select count(distinct order_id) from baskets) / (a.orders * b.orders) as lift
from baskets a
join baskets b on a.order_id = b.order_id and a.product_id < b.product_id
group by product_a, product_b, orders_a, orders_b
