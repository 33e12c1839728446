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
)
select
    user_id,
    row_number() over in_time as version,
    * exclude (user_id, state),
    lead(valid_from) over in_time as valid_to
from changed
window in_time as (partition by user_id order by valid_from nulls first)
