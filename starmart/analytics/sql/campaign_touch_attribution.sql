with credits as (
    select
        order_id,
        price_usd,
        first(utm_campaign order by s.created_at, s.website_session_id) as first_touch,
        last(utm_campaign order by s.created_at, s.website_session_id) as last_touch
    from shop_orders o
    join website_sessions s using (user_id)
    where s.created_at between o.created_at - interval 720 hours and o.created_at
    group by all
)
select model, utm_campaign, count(*) as order_count, sum(price_usd) as revenue_usd
from credits unpivot include nulls (utm_campaign for model in (first_touch, last_touch))
group by all
