-- The refund fact without its surrogate id.
select
    order_item_refund_id,
    order_id,
    product_id,
    items_returned,
    created_at as return_date,
    return_reason
from (select distinct * from order_item_refunds)
semi join shop_orders using (order_id)
semi join order_items using (order_id, product_id)
