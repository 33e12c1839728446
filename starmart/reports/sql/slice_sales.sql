select
    year(o.created_at) as year,
    quarter(o.created_at) as quarter,
    nullif(trim(product_name, ' '), '') as product_name,
    nullif(trim(billing_country, ' '), '') as billing_country,
    count(*) as units,
    sum(i.price_usd) as revenue_usd,
    sum(i.cogs_usd) as cogs_usd
from order_items i
join shop_orders o using (order_id)
left join (select distinct * from products) using (product_id)
left join (select distinct * from shop_users) using (user_id)
where isodow(o.created_at) >= 6
    and not exists (select 1 from order_item_refunds r where r.order_item_id = i.order_item_id)
group by all
