-- Decimal division is inexact in DuckDB, so halves are rounded in integers.
with years as (
    select
        billing_state,
        billing_country,
        year(created_at) as year,
        sum(price_usd) as total_revenue,
        lag(sum(price_usd)) over (
            partition by billing_state, billing_country order by year(created_at)
        ) as previous_year_revenue
    from shop_orders
    join (select distinct * from shop_users) using (user_id)
    where created_at is not null
    group by billing_state, billing_country, year(created_at)
)
select
    *,
    total_revenue - previous_year_revenue as yoy_change,
    (sign(yoy_change * previous_year_revenue)
        * ((abs(yoy_change * 2000000) + abs(previous_year_revenue * 100))::hugeint
            // nullif(abs(previous_year_revenue * 200)::hugeint, 0))
        * 0.01)::decimal(20, 2) as yoy_percentage_change
from years
