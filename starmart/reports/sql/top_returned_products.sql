select product_name, count(*) as total_items_returned, sum(price_usd) as lost_revenue
from order_items
join (select distinct * from products) using (product_id)
group by all
order by total_items_returned desc, product_name nulls first
limit 2
