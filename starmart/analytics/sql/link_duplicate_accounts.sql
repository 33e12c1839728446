with recursive accounts as (
    select distinct
        user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            as email
    from shop_users
),
links (one, other) as (
    select user_id, min(user_id) over (partition by email) from accounts where contains(email, '@')
    union
    select o.user_id, s.user_id
    from shop_orders o
    join website_sessions s using (website_session_id)
    where o.user_id in (select user_id from accounts)
        and s.user_id in (select user_id from accounts)
),
both_ways (one, other) as (select one, other from links union select other, one from links),
reach (user_id, origin) as (
    select user_id, user_id from accounts
    union
    select other, origin from reach join both_ways on one = user_id where origin < other
)
select
    user_id,
    min(origin) as household_id,
    count(*) over (partition by min(origin)) as account_count
from reach
group by user_id
