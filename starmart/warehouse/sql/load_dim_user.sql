select distinct
    user_id,
    nullif(trim(first_name, ' '), '') as first_name,
    nullif(trim(last_name, ' '), '') as last_name,
    nullif(trim(email, ' '), '') as email,
    null::varchar as billing_city,
    null::varchar as billing_state,
    null::varchar as billing_country
from shop_users
