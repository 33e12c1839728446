-- Decimal division is inexact in DuckDB, so halves are rounded in integers.
with months as (
    select
        date_trunc('month', created_at) as period,
        sum(price_usd) as sales,
        sum(cogs_usd) as cost,
        count(*) as n
    from shop_orders
    group by all
)
select
    year(period) as order_year,
    month(period) as order_month,
    (sign(sales) * ((abs(sales * 2000000)::hugeint + n) // (2 * n)) * 0.000001)::decimal(24, 6)
        as avg_revenue,
    (sign(cost) * ((abs(cost * 2000000)::hugeint + n) // (2 * n)) * 0.000001)::decimal(24, 6)
        as avg_cogs
from months
order by period nulls first
