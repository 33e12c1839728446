with unlinked as (select user_id from shop_orders where website_session_id is null)
select
    (select count(*) from shop_orders anti join website_sessions using (user_id))
        as sessionless_orders,
    (select count(*) from unlinked) as unlinked_orders,
    (select count(*) from unlinked left join website_sessions using (user_id))
        as unlinked_order_rows,
    (select count(*) from order_items semi join shop_orders using (order_id)) as matched_items
