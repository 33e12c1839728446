with limits (column_name, max_length) as (
    values
        ('first_name', 50), ('last_name', 50), ('email', 100), ('billing_city', 100),
        ('billing_state', 100), ('billing_country', 100), ('product_name', 255),
        ('return_reason', 255), ('pageview_url', 500), ('utm_source', 12), ('utm_campaign', 20),
        ('utm_content', 15), ('device_type', 20), ('http_referer', 30)
),
cells (table_name, column_name, cell) as (
    select 'website_pageviews', * from (select columns(*)::varchar from website_pageviews)
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'website_sessions', * from (select columns(*)::varchar from website_sessions)
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'shop_orders', * from (select columns(*)::varchar from shop_orders)
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'order_items', * from (select columns(*)::varchar from order_items)
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'order_item_refunds', * from (select columns(*)::varchar from order_item_refunds)
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'shop_users', * from (select columns(*)::varchar from shop_users)
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'products', * from (select columns(*)::varchar from products)
        unpivot include nulls (cell for column_name in (columns(*)))
)
select
    table_name,
    column_name,
    max_length,
    count(cells.table_name) as row_count,
    count(cells.table_name) - count(cell) as null_count,
    count(*) filter (length(cell) > max_length) as too_long
from (select distinct table_name, column_name from information_schema.columns)
left join cells using (table_name, column_name)
left join limits using (column_name)
where table_name in (
    'website_pageviews', 'website_sessions', 'shop_orders', 'order_items', 'order_item_refunds',
    'shop_users', 'products'
)
group by all
