select
    row_number() over (
        order by coalesce(created_at >= timestamp '2024-01-01', true), order_item_refund_id
    ) as refund_number,
    order_item_refund_id,
    created_at,
    order_id
from (select distinct * from order_item_refunds)
