select product_id, user_id, count(*) as returned_units, sum(i.price_usd) as returned_revenue
from order_items i
join shop_orders using (order_id)
where exists (select 1 from order_item_refunds r where r.order_item_id = i.order_item_id)
group by all
