select distinct user_id
from shop_orders
anti join website_sessions using (user_id)
