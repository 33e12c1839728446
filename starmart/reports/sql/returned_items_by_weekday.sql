select dayname(created_at) as day_of_week, count(*) as total_returns
from order_items
where date_trunc('month', created_at) = date '2022-06-01'
group by day_of_week
order by min(isodow(created_at))
