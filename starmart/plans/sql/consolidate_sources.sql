with counts (table_name, rows_read, rows_landed) as (
    select 'website_pageviews', count(*), count(distinct t) from website_pageviews t
    union all
    select 'website_sessions', count(*), count(distinct t) from website_sessions t
    union all
    select 'shop_orders', count(*), count(distinct t) from shop_orders t
    union all
    select 'order_items', count(*), count(distinct t) from order_items t
    union all
    select 'order_item_refunds', count(*), count(distinct t) from order_item_refunds t
    union all
    select 'shop_users', count(*), count(distinct t) from shop_users t
    union all
    select 'products', count(*), count(distinct t) from products t
)
select *, rows_read - rows_landed as repeats_dropped
from counts
