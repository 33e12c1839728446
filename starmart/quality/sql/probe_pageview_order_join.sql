select
    website_pageview_id,
    order_id,
    v.website_session_id as pageview_session_id,
    o.website_session_id as order_session_id
from (select distinct * from website_pageviews) v
left join shop_orders o on o.website_session_id = v.website_session_id
order by website_pageview_id, order_id
limit 10
