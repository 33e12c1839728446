-- The page dimension without its surrogate id.
select distinct website_pageview_id, pageview_url, created_at, website_session_id
from website_pageviews
where pageview_url is not null
    and (website_session_id is null
        or website_session_id in (select website_session_id from website_sessions))
