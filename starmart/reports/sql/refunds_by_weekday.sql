select dayname(created_at) as day_of_week, count(*) as number_of_returns
from (select distinct * from order_item_refunds)
where date_trunc('month', created_at) = date '2021-03-01'
group by day_of_week
order by min(dayofweek(created_at))
