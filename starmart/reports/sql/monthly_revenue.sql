select year(created_at) as year, month(created_at) as month, sum(price_usd) as total_revenue
from shop_orders
where created_at is not null
group by all
order by year, month
