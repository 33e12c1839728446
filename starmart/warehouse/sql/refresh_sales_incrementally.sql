with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
),
lines as (
    select
        o.created_at::date as date,
        product_id,
        user_id,
        website_session_id,
        i.price_usd,
        i.cogs_usd,
        o.created_at < timestamp '2024-06-01'
            and i.created_at < timestamp '2024-06-01'
            and not exists (
                select 1
                from order_item_refunds r
                where r.order_item_id = i.order_item_id and r.created_at < timestamp '2024-06-01'
            ) as was_sold,
        not exists (select 1 from order_item_refunds r where r.order_item_id = i.order_item_id)
            as is_sold
    from order_items i
    join linked_orders o using (order_id)
),
states as (
    select
        date,
        product_id,
        user_id,
        website_session_id,
        nullif(count(*) filter (is_sold), 0) as units,
        sum(price_usd) filter (is_sold) as revenue_usd,
        sum(cogs_usd) filter (is_sold) as cogs_usd,
        nullif(count(*) filter (was_sold), 0) as old_units,
        sum(price_usd) filter (was_sold) as old_revenue,
        sum(cogs_usd) filter (was_sold) as old_cogs
    from lines
    group by all
)
select
    * exclude (old_units, old_revenue, old_cogs),
    case when old_units is null then 'insert' when units is null then 'delete' else 'update' end
        as change_type
from states
where units is distinct from old_units
    or revenue_usd is distinct from old_revenue
    or cogs_usd is distinct from old_cogs
