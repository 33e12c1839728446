with trails as (
    select
        website_session_id,
        string_agg(
            list_position(['/bag', '/checkout/address', '/checkout/payment'], pageview_url), ''
            order by created_at, website_pageview_id
        ) as trail
    from (select distinct * from website_pageviews)
    where created_at is not null
    group by all
)
select
    device_type,
    count(*) as session_count,
    count(*) filter (regexp_matches(trail, '1')) as reached_bag,
    count(*) filter (regexp_matches(trail, '1.*2')) as reached_address,
    count(*) filter (regexp_matches(trail, '1.*2.*3')) as reached_payment,
    count(*) filter (
        regexp_matches(trail, '1.*2.*3')
            and website_session_id in (select website_session_id from shop_orders)
    ) as ordered
from website_sessions
left join trails using (website_session_id)
group by device_type
