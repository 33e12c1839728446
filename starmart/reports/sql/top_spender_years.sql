select user_id, year(created_at) as order_year, sum(price_usd) as total_spent
from shop_orders
group by all
order by total_spent desc nulls last, user_id nulls first, order_year nulls first
limit 5
