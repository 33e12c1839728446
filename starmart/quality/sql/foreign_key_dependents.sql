with links (parent_table, child_table, child_column, dependent_rows, referenced_keys) as (
    select 'website_sessions', 'website_pageviews', 'website_session_id',
        count(*), count(distinct website_session_id)
    from website_pageviews
    where website_session_id in (select website_session_id from website_sessions)
    union all
    select 'website_sessions', 'shop_orders', 'website_session_id',
        count(*), count(distinct website_session_id)
    from shop_orders
    where website_session_id in (select website_session_id from website_sessions)
    union all
    select 'shop_users', 'website_sessions', 'user_id',
        count(*), count(distinct user_id)
    from website_sessions
    where user_id in (select user_id from shop_users)
    union all
    select 'shop_users', 'shop_orders', 'user_id',
        count(*), count(distinct user_id)
    from shop_orders
    where user_id in (select user_id from shop_users)
    union all
    select 'shop_orders', 'order_items', 'order_id',
        count(*), count(distinct order_id)
    from order_items
    where order_id in (select order_id from shop_orders)
    union all
    select 'shop_orders', 'order_item_refunds', 'order_id',
        count(*), count(distinct order_id)
    from order_item_refunds
    where order_id in (select order_id from shop_orders)
    union all
    select 'products', 'order_items', 'product_id',
        count(*), count(distinct product_id)
    from order_items
    where product_id in (select product_id from products)
    union all
    select 'products', 'shop_orders', 'primary_product_id',
        count(*), count(distinct primary_product_id)
    from shop_orders
    where primary_product_id in (select product_id from products)
)
select * from links
