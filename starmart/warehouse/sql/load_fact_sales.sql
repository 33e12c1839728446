with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
)
select
    o.created_at::date as date,
    product_id,
    user_id,
    website_session_id,
    count(*) as units,
    sum(i.price_usd) as revenue_usd,
    sum(i.cogs_usd) as cogs_usd
from order_items i
join linked_orders o using (order_id)
where not exists (select 1 from order_item_refunds r where r.order_item_id = i.order_item_id)
group by all
