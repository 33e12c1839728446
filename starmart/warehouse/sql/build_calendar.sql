with days as (
    select unnest(
        generate_series(min(created_at)::date, max(created_at)::date, interval 1 day)
    )::date as date
    from shop_orders
)
select
    date,
    day(date) as day,
    month(date) as month,
    monthname(date) as month_name,
    year(date) as year,
    quarter(date) as quarter,
    (date - date_trunc('week', make_date(year(date), 1, 4))::date + 7) // 7 as week,
    dayname(date) as weekday_name,
    (isodow(date) >= 6)::int as is_weekend
from days
