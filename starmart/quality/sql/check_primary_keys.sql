with key_values (key_name, key_1, key_2) as (
    select 'website_pageviews', website_pageview_id, null from website_pageviews
    union all
    select 'website_sessions', website_session_id, null from website_sessions
    union all
    select 'shop_orders', order_id, null from shop_orders
    union all
    select 'order_items', order_item_id, null from order_items
    union all
    select 'order_item_refunds', order_item_refund_id, null from order_item_refunds
    union all
    select 'shop_users', user_id, null from shop_users
    union all
    select 'products', product_id, null from products
    union all
    select 'user_extracts', user_id, null from user_extracts
    union all
    select 'purchase_pair', order_id, product_id from order_items
)
select
    *,
    count(*) as row_count,
    if(key_1 is null or (key_name = 'purchase_pair' and key_2 is null), 'null', 'duplicate')
        as problem
from key_values
group by key_name, key_1, key_2
having row_count > 1 or problem = 'null'
