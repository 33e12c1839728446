select
    user_id,
    first_name,
    last_name,
    year(created_at) as year,
    sum(price_usd * items_purchased) as total_spent
from shop_orders
join (select distinct * from shop_users) using (user_id)
group by all
order by total_spent desc nulls last, user_id, year nulls first
limit 5
