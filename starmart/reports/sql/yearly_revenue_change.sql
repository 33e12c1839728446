select
    year(created_at) as year,
    sum(price_usd) as total_revenue,
    sum(price_usd) - lag(sum(price_usd)) over (order by year(created_at) nulls first)
        as revenue_change
from shop_orders
group by year(created_at)
