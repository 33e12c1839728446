select 'website_pageviews' as table_name, count(*) as row_count from website_pageviews
union all
select 'website_sessions', count(*) from website_sessions
union all
select 'shop_orders', count(*) from shop_orders
union all
select 'order_items', count(*) from order_items
union all
select 'order_item_refunds', count(*) from order_item_refunds
union all
select 'shop_users', count(*) from shop_users
union all
select 'products', count(*) from products
