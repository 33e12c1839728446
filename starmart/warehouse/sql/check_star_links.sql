with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
),
sales as (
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
),
returns as (
    select
        r.first_refund::date as date,
        product_id,
        user_id,
        website_session_id,
        count(*) as units,
        sum(i.price_usd) as revenue_usd,
        sum(i.cogs_usd) as cogs_usd
    from order_items i
    join linked_orders using (order_id)
    join (
        select order_item_id, min(created_at) as first_refund from order_item_refunds group by all
    ) r using (order_item_id)
    group by all
),
facts as (
    select 'fact_sales' as fact, * from sales
    union all
    select 'fact_returns', * from returns
),
links (link_name, is_null, is_found) as (
    select fact || '_dim_date', date is null, date in (select created_at::date from shop_orders)
    from facts
    union all
    select fact || '_dim_product', product_id is null,
        product_id in (select product_id from products)
    from facts
    union all
    select fact || '_dim_user', user_id is null, user_id in (select user_id from shop_users)
    from facts
    union all
    select fact || dimension, null, null
    from unnest(['fact_sales', 'fact_returns']) f (fact),
        unnest(['_dim_date', '_dim_product', '_dim_user']) d (dimension)
)
select
    link_name,
    count(is_null) as child_rows,
    count(*) filter (is_null) as null_rows,
    child_rows - null_rows - count(*) filter (is_found) as orphan_rows
from links
group by link_name
