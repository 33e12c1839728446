with days as (
    select unnest(
        generate_series(min(created_at)::date, max(created_at)::date, interval 1 day)
    )::date as date
    from shop_orders
),
daily as (
    select date, count(order_id) as order_count, coalesce(sum(price_usd), 0) as revenue_usd
    from days
    left join shop_orders on created_at::date = date
    group by all
)
select
    *,
    sum(revenue_usd) over (order by date rows 6 preceding) as revenue_7_days,
    sum(revenue_usd) over (partition by year(date) order by date) as revenue_year_to_date
from daily
order by date
