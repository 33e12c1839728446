select distinct website_pageview_id, pageview_url, created_at, website_session_id
from website_pageviews
order by website_pageview_id
limit 10
