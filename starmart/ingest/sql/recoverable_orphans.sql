with offered as (
    select distinct sheet_name, try_cast(website_session_id as bigint) as website_session_id
    from session_imports
    where regexp_full_match(session_imports.website_session_id, ' *-?[0-9]+ *')
)
select
    sheet_name,
    count(distinct website_session_id) as session_count,
    count(*) as pageview_rows
from website_pageviews
anti join website_sessions using (website_session_id)
join offered using (website_session_id)
group by all
