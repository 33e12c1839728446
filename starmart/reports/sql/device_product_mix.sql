with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
),
units as (
    select
        product_name,
        count(*) filter (device_type = 'mobile') as mobile_units,
        count(*) filter (device_type = 'desktop') as desktop_units
    from order_items
    join linked_orders using (order_id)
    join website_sessions using (website_session_id)
    join (select distinct * from products) using (product_id)
    where device_type in ('mobile', 'desktop')
    group by all
)
select
    *,
    mobile_units / nullif(sum(mobile_units) over (), 0) as mobile_share,
    desktop_units / nullif(sum(desktop_units) over (), 0) as desktop_share
from units
