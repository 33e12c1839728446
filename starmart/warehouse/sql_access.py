"""Ad-hoc SQL over a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sinks.tables import Store
from starmart.sinks.views import publish_manifests, query_store

# Deduplicate buyers and sessions per quarter and product before joining their dimensions, so hot
# keys such as a reseller or a kiosk do not skew the joins. The page dimension has far more
# sessions, so its ids are packed into bitmaps of 64 consecutive ids per row.
SALES_VS_RETURNS_SQL = """
with facts as (
    select year, quarter, product_name, is_sale, units, revenue_usd, user_id, website_session_id
    from (select *, true as is_sale from fact_sales union all select *, false from fact_returns)
    left join dim_date using (date)
    left join dim_product using (product_id)
),
tracked as (
    select
        shiftright(website_session_id, 6) as word,
        bit_or(shiftleft(1L, (website_session_id & 63)::int)) as bits
    from dim_landing_page
    group by word
),
parts as (
    select year, quarter, product_name, if(is_sale, 'sale', 'return') as kind, units, revenue_usd
    from facts
    union all
    select year, quarter, product_name, 'buyer', null, null
    from (select distinct year, quarter, product_name, user_id from facts where is_sale)
    left semi join dim_user using (user_id)
    union all
    select year, quarter, product_name, 'session', null, null
    from (select distinct year, quarter, product_name, website_session_id from facts where is_sale)
    left semi join tracked
        on shiftright(website_session_id, 6) = word
        and getbit(bits, (website_session_id & 63)::int) = 1
)
select
    year,
    quarter,
    product_name,
    coalesce(sum(if(kind = 'sale', units, 0)), 0) as sold_units,
    coalesce(sum(if(kind = 'sale', revenue_usd, 0)), 0)::decimal(20, 2) as sold_revenue,
    coalesce(sum(if(kind = 'return', units, 0)), 0) as returned_units,
    coalesce(sum(if(kind = 'return', revenue_usd, 0)), 0)::decimal(20, 2) as returned_revenue,
    count_if(kind = 'buyer') as known_buyers,
    count_if(kind = 'session') as tracked_sessions
from parts
group by year, quarter, product_name
"""


def run_query_warehouse_sql(
    spark: SparkSession, warehouse_dir: str, *, sql: str = SALES_VS_RETURNS_SQL
) -> DataFrame:
    """Run a Spark SQL query over the warehouse tables. The default compares sales and returns.

    Also publishes a manifest of each table's current files, for tools outside Spark.
    """
    warehouse = Store(spark, warehouse_dir)
    publish_manifests(warehouse)
    return query_store(warehouse, sql)
