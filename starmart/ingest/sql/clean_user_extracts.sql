with cleaned as (
    select
        user_id,
        nullif(trim(first_name, ' '), '') as first_name,
        nullif(trim(last_name, ' '), '') as last_name,
        nullif(trim(email, ' '), '') as email,
        nullif(trim(billing_city, ' '), '') as billing_city,
        nullif(trim(billing_state, ' '), '') as billing_state,
        nullif(trim(billing_country, ' '), '') as billing_country,
        extracted_at
    from user_extracts
    where user_id is not null
),
latest as (
    select *
    from cleaned
    qualify row_number() over (
        partition by user_id
        order by extracted_at desc nulls last, first_name nulls last, last_name nulls last,
            email nulls last, billing_city nulls last, billing_state nulls last,
            billing_country nulls last
    ) = 1
)
select * from latest
