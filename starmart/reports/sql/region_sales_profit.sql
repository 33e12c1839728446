select
    billing_state,
    billing_country,
    sum(price_usd) as total_sales,
    sum(price_usd - cogs_usd) as total_profit
from shop_orders
join (select distinct * from shop_users) using (user_id)
group by all
order by total_sales desc nulls last, billing_state nulls first, billing_country nulls first
