with linked_orders as (
    select o.* replace (coalesce(o.website_session_id, f.smallest) as website_session_id)
    from shop_orders o
    left join (
        select user_id, min(website_session_id) as smallest from website_sessions group by all
    ) f using (user_id)
)
select
    pageview_url as landing_page,
    utm_campaign,
    utm_source,
    count(distinct order_id) as order_count
from linked_orders
join website_sessions using (website_session_id)
join website_pageviews using (website_session_id)
where pageview_url is not null
group by all
order by order_count desc, landing_page, utm_campaign nulls first, utm_source nulls first
