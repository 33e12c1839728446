select
    order_id,
    case
        when o.order_id is null then 'no_order'
        when i.order_id is null then 'no_items'
        when o.price_usd is distinct from item_price
            or o.cogs_usd is distinct from item_cogs
            or items_purchased is distinct from items then 'mismatch'
    end as problem,
    o.price_usd as order_price,
    item_price,
    o.cogs_usd as order_cogs,
    item_cogs,
    items_purchased,
    coalesce(items, 0) as item_count
from shop_orders o
full join (
    select order_id, sum(price_usd) as item_price, sum(cogs_usd) as item_cogs, count(*) as items
    from order_items
    where order_id is not null
    group by all
) i using (order_id)
where problem is not null
