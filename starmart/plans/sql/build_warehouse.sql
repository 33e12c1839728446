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
)
select
    'fact_sales' as table_name,
    count(*) as row_count,
    coalesce(sum(units), 0)::bigint as units,
    sum(revenue_usd) as revenue_usd
from sales
union all
select 'fact_returns', count(*), coalesce(sum(units), 0)::bigint, sum(revenue_usd) from returns
union all
select 'dim_date', count(distinct created_at::date), null, null from shop_orders
union all
select 'dim_product', count(distinct product_id), null, null from products
union all
select 'dim_user', count(distinct user_id), null, null from shop_users
union all
select 'dim_landing_page', count(distinct website_pageview_id), null, null
from website_pageviews
where pageview_url is not null
    and (website_session_id is null
        or website_session_id in (select website_session_id from website_sessions))
