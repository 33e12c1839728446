-- The session landing pages without their surrogate id.
select pageview_url, utm_campaign, utm_source, v.created_at, website_session_id
from website_pageviews v
join website_sessions using (website_session_id)
where pageview_url is not null
qualify row_number() over (
    partition by website_session_id order by v.created_at nulls last, website_pageview_id
) = 1
