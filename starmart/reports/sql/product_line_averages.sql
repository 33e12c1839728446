-- Decimal division is inexact in DuckDB, so halves are rounded in integers.
with totals as (
    select
        date_trunc('month', o.created_at) as period,
        product_name,
        sum(price_usd) as sales,
        sum(cogs_usd) as cost,
        count(*) as n
    from shop_orders o
    join (select distinct * from products) p on p.product_id = o.primary_product_id
    group by all
)
select
    product_name as product_line,
    year(period) as order_year,
    month(period) as order_month,
    quarter(period) as order_quarter,
    (sign(sales) * ((abs(sales * 2000000)::hugeint + n) // (2 * n)) * 0.000001)::decimal(24, 6)
        as avg_revenue,
    (sign(cost) * ((abs(cost * 2000000)::hugeint + n) // (2 * n)) * 0.000001)::decimal(24, 6)
        as avg_cogs
from totals
order by period nulls first, product_name nulls first
