-- Decimal division is inexact in DuckDB, so halves are rounded in integers.
with months as (
    select
        strftime(created_at, '%Y-%m') as month_year,
        sum(price_usd * items_purchased) as sales,
        count(*) as n
    from shop_orders
    group by all
)
select
    month_year,
    (sign(sales) * ((abs(sales * 2000000)::hugeint + n) // (2 * n)) * 0.000001)::decimal(24, 6)
        as avg_revenue
from months
order by month_year nulls first
