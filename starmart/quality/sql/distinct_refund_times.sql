select created_at
from order_item_refunds
group by all
order by created_at nulls first
