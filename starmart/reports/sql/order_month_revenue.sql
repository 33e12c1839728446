select
    year(created_at) as order_year,
    month(created_at) as order_month,
    sum(price_usd) as total_revenue
from shop_orders
group by all
order by order_year nulls first, order_month
