select created_at::date as purchase_date, count(*) as purchase_count
from shop_orders
semi join shop_users using (user_id)
where date_trunc('month', created_at) = date '2021-03-01'
group by all
order by purchase_date
