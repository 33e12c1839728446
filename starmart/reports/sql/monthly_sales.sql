select strftime(created_at, '%Y-%m') as month_year, sum(price_usd) as total_sales
from shop_orders
group by all
order by month_year nulls first
