with sales as (
    select
        year(o.created_at) as year,
        product_id,
        nullif(trim(billing_country, ' '), '') as billing_country,
        i.price_usd,
        i.cogs_usd
    from order_items i
    join shop_orders o using (order_id)
    left join (select distinct * from shop_users) using (user_id)
    where not exists (select 1 from order_item_refunds r where r.order_item_id = i.order_item_id)
)
select
    grouping(year, product_id, billing_country) as level,
    year,
    product_id,
    billing_country,
    count(*) as units,
    sum(price_usd) as revenue_usd,
    sum(cogs_usd) as cogs_usd
from sales
group by cube (year, product_id, billing_country)
having count(*) > 0
