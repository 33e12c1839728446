select created_at::date as return_date, count(*) as number_of_returns
from (select distinct * from order_item_refunds)
group by all
order by number_of_returns desc, return_date nulls first
limit 2
