with visits as (
    select
        website_session_id,
        first(pageview_url order by created_at nulls last, website_pageview_id) as landing_page,
        count(*) as views
    from (select distinct * from website_pageviews)
    where pageview_url is not null
    group by all
)
select
    landing_page,
    utm_source,
    count(*) as session_count,
    count(*) filter (views = 1) as bounced_sessions,
    count(*) filter (website_session_id in (select website_session_id from shop_orders))
        as ordering_sessions,
    ordering_sessions / session_count as conversion_rate
from visits
join website_sessions using (website_session_id)
group by landing_page, utm_source
