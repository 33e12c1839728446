select distinct billing_city
from shop_users
where user_id in (
    select user_id
    from shop_orders
    where created_at >= timestamp '2024-03-01' and created_at <= timestamp '2024-03-31'
)
