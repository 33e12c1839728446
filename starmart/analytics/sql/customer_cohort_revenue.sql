with placed as (
    select *, date_trunc('month', min(created_at) over (partition by user_id)) as cohort
    from shop_orders
    where user_id is not null and created_at is not null
),
sizes as (select cohort, count(distinct user_id) as cohort_size from placed group by all)
select
    strftime(cohort, '%Y-%m') as cohort_month,
    date_diff('month', cohort, created_at) as months_since,
    cohort_size,
    count(distinct user_id) as buyers,
    count(*) as order_count,
    sum(price_usd) as revenue_usd
from placed
join sizes using (cohort)
group by all
