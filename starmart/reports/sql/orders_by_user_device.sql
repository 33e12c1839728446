select device_type, count(*) as number_of_orders
from shop_orders
join (select distinct user_id, device_type from website_sessions) using (user_id)
group by all
order by number_of_orders desc, device_type nulls first
