select distinct
    product_id,
    nullif(trim(product_name, ' '), '') as product_name,
    null::varchar as product_category,
    null::varchar as product_description
from products
