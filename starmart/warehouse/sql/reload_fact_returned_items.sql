select
    order_id,
    product_id,
    price_usd,
    1 as items_returned,
    cogs_usd,
    created_at::date as return_date
from order_items
