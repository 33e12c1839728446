select distinct *
from website_pageviews
where (website_session_id in (select website_session_id from website_sessions)) is not false
