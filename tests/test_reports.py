"""Tests for edge cases in report logic and for the reports' physical plans."""

import re
from datetime import date
from decimal import Decimal

import pytest

from starmart.jobs import discover_jobs
from starmart.quality.audits import audit_order_links
from starmart.reports import customers, marketing, returns, revenue
from starmart.reports.slices import run_slice_sales
from starmart.schemas import ITEMS, ORDERS, PRODUCTS, REFUNDS, SESSIONS, USERS
from starmart.warehouse.dimensions import build_date_dimension
from starmart.warehouse.item_facts import returned_items
from tests.support import (
    assert_matches_sql,
    bag,
    create_dataframe,
    physical_plan,
    collect_rows,
)

JOBS = discover_jobs()
QUERY_MODULES = ("starmart.reports", "starmart.analytics", "starmart.quality.audits")


@pytest.fixture
def orders(spark):
    """Return a factory for user 1's orders from (timestamp, price, item count, cost) tuples."""
    return lambda *rows: create_dataframe(
        spark,
        ORDERS,
        [(i, ts, 1, None, None, *amounts) for i, (ts, *amounts) in enumerate(rows)],
    )


@pytest.fixture
def users(spark):
    return create_dataframe(spark, USERS, [(1,), (1,)])


def test_yearly_growth_skips_missing_years_and_has_null_rate_after_zero_revenue(orders):
    orders_df = orders(
        ("2020-05-05", 100), ("2022-05-05", 0), ("2023-05-05", 50), (None, 7)
    )
    assert sorted(collect_rows(revenue.yearly_revenue_growth(orders_df))) == [
        (2020, 100, None, None, None),
        (2022, 0, 100, -100, Decimal("-100.00")),
        (2023, 50, 0, 50, None),
    ]


def test_monthly_revenue_excludes_dates_missing_from_date_dimension(orders):
    dim_date_df = build_date_dimension(orders(("2024-01-01",)))
    orders_df = orders(("2024-01-01 23:59:59", 5), ("2024-01-02", 7))
    assert collect_rows(revenue.monthly_revenue(orders_df, dim_date_df)) == [
        (2024, 1, 5)
    ]


def test_null_cost_excludes_order_from_profit_only(orders, users):
    orders_df = orders((None, 10, 1, 4), (None, 20, 1, None))
    assert collect_rows(customers.region_sales_profit(orders_df, users)) == [
        (None, None, 30, 6)
    ]


def test_average_denominator_includes_orders_with_null_price(orders):
    orders_df = orders(("2024-01-01", 10, 3), ("2024-01-02", None, 1))
    assert collect_rows(revenue.monthly_order_averages(orders_df)) == [
        (2024, 1, 5, None)
    ]
    assert collect_rows(revenue.monthly_average_revenue(orders_df)) == [("2024-01", 15)]


def test_buyer_cities_cuts_off_at_start_of_last_day_unlike_daily_purchases(
    orders, users
):
    midnight_df = orders(("2024-03-31",))
    morning_df = orders(("2024-03-31 09:00:00",))
    assert collect_rows(customers.buyer_cities(midnight_df, users, "2024-03")) == [
        (None,)
    ]
    assert collect_rows(customers.buyer_cities(morning_df, users, "2024-03")) == []
    assert collect_rows(customers.daily_purchases(morning_df, users, "2024-03")) == [
        (date(2024, 3, 31), 1)
    ]


def test_refund_weeks_start_on_sunday_and_return_weeks_on_monday(spark):
    days = ["2021-03-07", "2021-03-08"]
    refunds_df = create_dataframe(spark, REFUNDS, enumerate(days))
    fact_df = returned_items(
        create_dataframe(spark, ITEMS, [(1, *[None] * 4, day) for day in days])
    )
    sunday_first = [("Sunday", 1), ("Monday", 1)]
    assert (
        collect_rows(returns.refunds_by_weekday(refunds_df, "2021-03")) == sunday_first
    )
    assert (
        collect_rows(returns.returned_units_by_weekday(fact_df, "2021-03"))
        == sunday_first[::-1]
    )


def test_orders_are_attributed_to_all_user_devices_but_items_to_one(spark):
    sessions = [
        (i, None, 1, *[None] * 4, device)
        for i, device in enumerate(["desktop", "mobile"])
    ]
    sessions = create_dataframe(spark, SESSIONS, sessions)
    orders_df = create_dataframe(spark, ORDERS, [(9, None, 1, 0)])
    items_df = create_dataframe(spark, ITEMS, [(1, 9, 5)])
    products_df = create_dataframe(spark, PRODUCTS, [(5, "lamp")])
    by_device_df = marketing.orders_by_user_device(orders_df, sessions)
    assert bag(by_device_df) == bag([("desktop", 1), ("mobile", 1)])
    sales_df = marketing.device_product_sales(
        items_df, orders_df, sessions, products_df
    )
    assert collect_rows(sales_df) == [("desktop", "lamp", 1)]


def test_order_without_session_counts_once_per_user_session(spark):
    sessions_df = create_dataframe(spark, SESSIONS, [(7, None, 1), (3, None, 1)])
    orders_df = create_dataframe(
        spark, ORDERS, [(1, None, 1), (2, None, 1, 7), (3, None, 2)]
    )
    assert collect_rows(
        audit_order_links(orders_df, sessions_df, create_dataframe(spark, ITEMS, []))
    ) == [(1, 2, 3, 0)]


@pytest.mark.parametrize("by", [[], ["user_id"], ["product_name", "year"]])
def test_slice_filters_on_attributes_not_in_group_by(spark, messy_dir, by):
    filters = {"billing_state": ["ash", None], "year": [2021, 2024]}
    sql = f"""
        select {"".join(f"{name}, " for name in by)} count(*) as units,
            sum(price_usd) as revenue_usd, sum(cogs_usd) as cogs_usd
        from order_items
        join (select order_id, user_id, year(created_at) as year from shop_orders) using (order_id)
        left join (select distinct * from shop_users) using (user_id)
        left join (
            select distinct product_id, nullif(trim(product_name, ' '), '') as product_name
            from products
        ) using (product_id)
        anti join order_item_refunds using (order_item_id)
        where year in (2021, 2024) and coalesce(trim(billing_state, ' '), '') in ('ash', '')
        group by all
    """
    assert_matches_sql(
        run_slice_sales(spark, messy_dir, by=by, where=filters), messy_dir, sql
    )


def test_slice_reads_only_required_dimensions(spark, messy_dir):
    by_year_df = run_slice_sales(spark, messy_dir, by=["year"], where={})
    assert not [
        file
        for file in by_year_df.inputFiles()
        if "users" in file or "products" in file
    ]
    with pytest.raises(ValueError, match="colour"):
        run_slice_sales(spark, messy_dir, where={"colour": ["red"]})


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if job.__module__.startswith(QUERY_MODULES)],
)
def test_plans_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, large_table_plans, messy_dir, name
):
    plan = physical_plan(JOBS[name](spark, messy_dir))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "name",
    [
        "buyer_cities",
        "daily_purchases",
        "daily_city_purchases",
        "refunds_by_weekday",
        "refunded_units_by_weekday",
        "returned_items_by_weekday",
        "top_refunded_products_in_month",
    ],
)
def test_month_filter_is_pushed_down_to_scan(spark, large_table_plans, messy_dir, name):
    plan = physical_plan(JOBS[name](spark, messy_dir))
    assert re.search(r"PushedFilters: [^\n]*GreaterThanOrEqual\(created_at", plan)
