select created_at::date as purchase_date, billing_city, count(*) as purchase_count
from shop_orders
join (select distinct * from shop_users) using (user_id)
where date_trunc('month', created_at) = date '2021-03-01' and billing_city is not null
group by all
order by purchase_date, billing_city
