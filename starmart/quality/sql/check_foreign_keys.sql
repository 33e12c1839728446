with links (link_name, child_rows, null_rows, matched_rows) as (
    select 'pageview_session', count(*), count(*) - count(website_session_id),
        count(*) filter (website_session_id in (select website_session_id from website_sessions))
    from website_pageviews
    union all
    select 'order_session', count(*), count(*) - count(website_session_id),
        count(*) filter (website_session_id in (select website_session_id from website_sessions))
    from shop_orders
    union all
    select 'session_user', count(*), count(*) - count(user_id),
        count(*) filter (user_id in (select user_id from shop_users))
    from website_sessions
    union all
    select 'order_user', count(*), count(*) - count(user_id),
        count(*) filter (user_id in (select user_id from shop_users))
    from shop_orders
    union all
    select 'item_order', count(*), count(*) - count(order_id),
        count(*) filter (order_id in (select order_id from shop_orders))
    from order_items
    union all
    select 'refund_order', count(*), count(*) - count(order_id),
        count(*) filter (order_id in (select order_id from shop_orders))
    from order_item_refunds
    union all
    select 'item_product', count(*), count(*) - count(product_id),
        count(*) filter (product_id in (select product_id from products))
    from order_items
    union all
    select 'order_product', count(*), count(*) - count(primary_product_id),
        count(*) filter (primary_product_id in (select product_id from products))
    from shop_orders
    union all
    select 'refund_purchase', count(*), count(*) filter (order_id is null or product_id is null),
        (select count(*) from order_item_refunds semi join order_items using (order_id, product_id))
    from order_item_refunds
)
select link_name, child_rows, null_rows, child_rows - null_rows - matched_rows as orphan_rows
from links
