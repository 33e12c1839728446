select website_session_id
from website_pageviews
anti join website_sessions using (website_session_id)
where website_session_id is not null or (select count(*) from website_sessions) = 0
group by all
