"""Business report sets, each published in a single run from one snapshot of the sources.

Each report is written to its own table, with file names that follow the report's sort order.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import count_table_rows, union_all
from starmart.plans.runs import DataFrameBuilder, JobRun
from starmart.quality.repairs import link_orders
from starmart.quality.spellings import STANDARDIZED_USERS, standardized_users
from starmart.reports.customers import (
    buyer_cities,
    daily_city_purchases,
    daily_purchases,
    region_sales_profit,
    region_yearly_growth,
    top_spender_years,
    top_spenders_named,
)
from starmart.reports.marketing import (
    device_product_sales,
    orders_by_page,
    orders_by_user_device,
    page_campaign_orders,
)
from starmart.reports.products import product_line_averages, product_month_averages
from starmart.reports.returns import (
    refunds_by_weekday,
    returned_units_by_weekday,
    top_refund_days,
    top_returned_products,
)
from starmart.reports.revenue import (
    monthly_average_revenue,
    monthly_order_averages,
    monthly_revenue,
    monthly_sales,
    order_month_revenue,
    yearly_revenue_change,
    yearly_revenue_growth,
)
from starmart.schemas import (
    BILLING_COLUMNS,
    DIM_LANDING_PAGE,
    FACT_RETURNED_ITEMS,
    ITEMS,
    ORDERS,
    REFUNDS,
    SOURCE_TABLES,
    USERS,
)
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop
from starmart.warehouse.item_facts import returned_items
from starmart.warehouse.pages import page_dimension

SUMMARY_TABLE = "published_reports"


@dataclass(frozen=True)
class WarehouseReportOptions:
    """Reporting months and top-N limits for the warehouse reports."""

    return_month: str = "2022-06"
    city_month: str = "2024-03"
    top_products: int = 2
    top_spenders: int = 5


def run_publish_source_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    refund_month: str = "2021-03",
    purchase_month: str = "2021-03",
    top_days: int = 2,
    top_spenders: int = 5,
) -> DataFrame:
    """Publish the thirteen reports on the source tables under ``source_reports``.

    The reports reflect both data repairs: orphan pageviews are excluded, and orders are
    backfilled.
    """
    shop = Shop(spark, source_dir)
    source_state = shop.pin([spec for spec in SOURCE_TABLES if spec is not ITEMS])
    options = (refund_month, purchase_month, top_days, top_spenders)
    run = JobRun(
        Store(spark, output_dir).folder("source_reports"),
        SUMMARY_TABLE,
        (source_state, options),
    )

    orders = shop.orders
    sessions = shop.sessions
    users = shop.users
    linked_orders = link_orders(orders, sessions)
    builders = {
        "orders_by_page": partial(
            orders_by_page, shop.pageviews, linked_orders, sessions
        ),
        "orders_by_user_device": partial(orders_by_user_device, orders, sessions),
        "monthly_revenue": partial(monthly_revenue, orders),
        "yearly_revenue_growth": partial(yearly_revenue_growth, orders),
        "monthly_sales": partial(monthly_sales, orders),
        "monthly_average_revenue": partial(monthly_average_revenue, orders),
        "product_month_averages": partial(
            product_month_averages, orders, shop.products
        ),
        "region_sales_profit": partial(region_sales_profit, orders, users),
        "top_spenders_named": partial(top_spenders_named, orders, users, top_spenders),
        "daily_purchases": partial(daily_purchases, orders, users, purchase_month),
        "daily_city_purchases": partial(
            daily_city_purchases, orders, users, purchase_month
        ),
        "top_refund_days": partial(top_refund_days, shop.refunds, top_days),
        "refunds_by_weekday": partial(refunds_by_weekday, shop.refunds, refund_month),
    }
    return _publish(run, builders)


def run_publish_warehouse_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    warehouse_dir: str | None = None,
    return_month: str = WarehouseReportOptions.return_month,
    city_month: str = WarehouseReportOptions.city_month,
    top_products: int = WarehouseReportOptions.top_products,
    top_spenders: int = WarehouseReportOptions.top_spenders,
) -> DataFrame:
    """Publish the twelve warehouse reports under ``warehouse_reports``.

    Returns and pages are read from ``fact_returned_items`` and ``dim_landing_page`` in
    ``warehouse_dir``; either table is loaded first if missing. Without a warehouse, the run
    writes both tables alongside the reports.
    """
    options = WarehouseReportOptions(
        return_month, city_month, top_products, top_spenders
    )
    shop = Shop(spark, source_dir)
    report_store = Store(spark, output_dir)
    warehouse = Store(spark, warehouse_dir) if warehouse_dir else None
    return publish_warehouse_reports(shop, warehouse, report_store, options)


def run_publish_region_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    purchase_month: str = "2021-03",
    city_month: str = "2024-03",
) -> DataFrame:
    """Publish the four region reports under ``region_reports``, with standardized location names.

    The standardized users are written first and read back. Returns the union of all four reports.
    """
    shop = Shop(spark, source_dir)
    inputs = (shop.pin([ORDERS, USERS]), purchase_month, city_month)
    run = JobRun(
        Store(spark, output_dir).folder("region_reports"), SUMMARY_TABLE, inputs
    )
    (users,) = run.write_all(
        {STANDARDIZED_USERS: partial(standardized_users, shop.users)}
    ).values()
    reports = run.write_all(
        {
            "region_sales_profit": partial(region_sales_profit, shop.orders, users),
            "region_yearly_growth": partial(region_yearly_growth, shop.orders, users),
            "daily_city_purchases": partial(
                daily_city_purchases, shop.orders, users, purchase_month
            ),
            "buyer_cities": partial(buyer_cities, shop.orders, users, city_month),
        }
    )
    run.finish(count_table_rows(reports, "report_name"))
    combined_df = union_all(
        df.withColumn("report_name", F.lit(name)) for name, df in reports.items()
    )
    key_cols = ["report_name", *BILLING_COLUMNS, "year", "purchase_date"]
    return combined_df.select(*key_cols, *combined_df.drop(*key_cols).columns)


def publish_warehouse_reports(
    shop: Shop,
    warehouse: Store | None,
    report_store: Store,
    options: WarehouseReportOptions = WarehouseReportOptions(),
) -> DataFrame:
    """Write the twelve warehouse reports and return their row counts."""
    report_store = report_store.folder("warehouse_reports")
    upstream_builders = {
        DIM_LANDING_PAGE: partial(page_dimension, shop.pageviews, shop.sessions),
        FACT_RETURNED_ITEMS: partial(returned_items, shop.items),
    }
    page_table, return_table = tables = [
        (warehouse or report_store).table(spec) for spec in upstream_builders
    ]
    source_state = shop.pin([spec for spec in SOURCE_TABLES if spec is not REFUNDS])
    if warehouse:
        for table, builder in zip(tables, upstream_builders.values()):
            if not table.exists():
                table.replace(builder())
            source_state.append((table.location, table.version()))
    run = JobRun(report_store, SUMMARY_TABLE, (source_state, options))
    if not warehouse:
        run.write_all(upstream_builders)

    return_month, city_month, top_products, top_spenders = astuple(options)
    orders = shop.orders
    sessions = shop.sessions
    users = shop.users
    products = shop.products
    linked_orders = link_orders(orders, sessions)
    returns = return_table.read()
    monthly_returns = return_table.read(return_month)
    column_mapping = {"billing_state": "state", "billing_country": "country"}
    builders = {
        "page_campaign_orders": partial(
            page_campaign_orders, page_table.read(), linked_orders, sessions
        ),
        "device_product_sales": partial(
            device_product_sales, shop.items, linked_orders, sessions, products
        ),
        "order_month_revenue": partial(order_month_revenue, orders),
        "yearly_revenue_change": partial(yearly_revenue_change, orders),
        "monthly_sales": _rename_report_columns(
            partial(monthly_sales, orders), {"month_year": "year_month"}
        ),
        "monthly_order_averages": partial(monthly_order_averages, orders),
        "product_line_averages": partial(product_line_averages, orders, products),
        "region_sales_profit": _rename_report_columns(
            partial(region_sales_profit, orders, users), column_mapping
        ),
        "top_spender_years": partial(top_spender_years, orders, top_spenders),
        "buyer_cities": partial(buyer_cities, orders, users, city_month),
        "top_returned_products": partial(
            top_returned_products, returns, products, top_products
        ),
        "returned_items_by_weekday": partial(
            returned_units_by_weekday, monthly_returns, return_month
        ),
    }
    return _publish(run, builders)


def _rename_report_columns(
    builder: DataFrameBuilder, column_mapping: dict[str, str]
) -> DataFrameBuilder:
    return lambda: builder().withColumnsRenamed(column_mapping)


def _publish(run: JobRun, builders: Mapping[str, DataFrameBuilder]) -> DataFrame:
    return run.finish(count_table_rows(run.write_all(builders), "report_name"))
