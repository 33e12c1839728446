with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
)
select
    o.* rename (created_at as order_date),
    u.* exclude (user_id),
    s.* exclude (website_session_id, created_at, user_id),
    v.pageview_url,
    p.* exclude (product_id) rename (created_at as product_created_date),
    i.product_id as item_product_id,
    i.price_usd as item_price_usd,
    month(o.created_at) as month,
    quarter(o.created_at) as quarter,
    year(o.created_at) as year
from linked_orders o
join (select distinct * from shop_users) u using (user_id)
join website_sessions s using (website_session_id)
join (select distinct * from products) p on p.product_id = o.primary_product_id
left join order_items i using (order_id)
left join (select distinct * from website_pageviews) v using (website_session_id)
where o.created_at is not null
