with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
)
select device_type, product_name, count(*) as product_sales
from order_items
join linked_orders using (order_id)
join website_sessions using (website_session_id)
join (select distinct * from products) using (product_id)
group by all
order by device_type nulls first, product_sales desc, product_name nulls first
