select distinct *
from shop_orders
order by order_id
limit 10
