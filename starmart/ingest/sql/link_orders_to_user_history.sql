with states as (
    select
        user_id,
        nullif(trim(first_name, ' '), '') as first_name,
        nullif(trim(last_name, ' '), '') as last_name,
        nullif(trim(email, ' '), '') as email,
        nullif(trim(billing_city, ' '), '') as billing_city,
        nullif(trim(billing_state, ' '), '') as billing_state,
        nullif(trim(billing_country, ' '), '') as billing_country,
        extracted_at,
        origin
    from (
        select *, 1 as origin from user_extracts
        union all by name
        select *, 2 as origin from shop_users
    )
    where user_id is not null
),
daily as (
    select * exclude (extracted_at, origin), extracted_at::date as valid_from
    from states
    qualify row_number() over (
        partition by user_id, extracted_at::date
        order by origin, extracted_at desc, first_name nulls last, last_name nulls last,
            email nulls last, billing_city nulls last, billing_state nulls last,
            billing_country nulls last
    ) = 1
),
changed as (
    select *, [first_name, last_name, email, billing_city, billing_state, billing_country] as state
    from daily
    window in_time as (partition by user_id order by valid_from nulls first)
    qualify state is distinct from lag(state) over in_time
),
versions as (
    select *, lead(valid_from) over (partition by user_id order by valid_from nulls first) as valid_to
    from changed
)
select
    o.order_id,
    o.user_id,
    o.created_at::date as order_date,
    o.price_usd,
    case
        when not exists (select 1 from versions k where k.user_id = o.user_id) then 'unknown_user'
        when o.created_at is null then 'undated'
        when v.user_id is null then 'too_early'
        else 'linked'
    end as status,
    v.valid_from,
    case when v.user_id is not null then (v.valid_to is null)::int end as is_current,
    v.billing_city,
    v.billing_state,
    v.billing_country
from shop_orders o
left join versions v
    on v.user_id = o.user_id
    and o.created_at::date >= coalesce(v.valid_from, '-infinity'::date)
    and o.created_at::date < coalesce(v.valid_to, 'infinity'::date)
