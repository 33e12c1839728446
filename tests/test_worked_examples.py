"""Check job output against hand-calculated results for the tiny shop dataset."""

from datetime import date, datetime

import pytest

from starmart.jobs import discover_jobs
from tests.support import bag, collect_rows
from tests.tiny_shop import ANN

JOBS = discover_jobs()

DEC_30 = date(2023, 12, 30)
DEC_31 = date(2023, 12, 31)
JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)
FIRST_REFUND = datetime(2023, 12, 31, 8)
SECOND_REFUND = datetime(2024, 1, 5, 8)
CHECKOUT_URLS = ["/", "/bag", "/checkout/address", "/checkout/payment"]

EXPECTED_ORDERED_ROWS = {
    "distinct_refund_times": [(None,), (FIRST_REFUND,), (SECOND_REFUND,)],
    "monthly_sales": [(None, 7), ("2023-12", 30), ("2024-01", 65)],
    "order_month_revenue": [(None, None, 7), (2023, 12, 30), (2024, 1, 65)],
    "orders_by_campaign": [("winter", 2), ("sale", 1)],
    "probe_pageview_order_join": [
        (1, None, 100, None),
        *[(pageview_id, 20, 101, 101) for pageview_id in (2, 3, 4, 5)],
        *[(pageview_id, 22, 102, 102) for pageview_id in (6, 7)],
        (8, 24, 999, 999),
        (9, None, None, None),
    ],
    "product_line_averages": [
        ("mug", None, None, None, 7, 3),
        ("lamp", 2023, 12, 4, 30, 12),
        ("lamp", 2024, 1, 1, 32.5, 1),
    ],
    "product_month_averages": [
        (None, None, "mug", None, 3),
        ("2023-12", 4, "lamp", 60, 12),
        ("2024-01", 1, "lamp", 32.5, 1),
    ],
    "revenue_trend_dashboard": [
        (DEC_30, 1, 30, 30, 30),
        (DEC_31, 0, 0, 30, 30),
        (JAN_1, 1, 60, 90, 60),
        (JAN_2, 2, 5, 95, 65),
    ],
    "top_refund_days": [(None, 1), (DEC_31, 1)],
    "top_returned_products": [("lamp", 3, 84), ("mug", 2, 19)],
    "top_spender_years": [
        (1, 2024, 60),
        (1, 2023, 30),
        (3, None, 7),
        (2, 2024, 5),
        (None, 2024, None),
    ],
    "top_spenders_named": [
        (1, "Ann", "Lee", 2023, 60),
        (1, "Ann", "Lee", 2024, 60),
        (2, "Bo", "Kim", 2024, 5),
        (3, "Cy", None, None, None),
    ],
    "yearly_revenue_change": [(None, 7, None), (2023, 30, 23), (2024, 65, 35)],
}

EXPECTED_UNORDERED_ROWS = {
    "append_new_pageviews": [(50, None, 7, "/new")],
    "build_warehouse": [
        *[(name, 3, None, None) for name in ("dim_date", "dim_product", "dim_user")],
        ("dim_landing_page", 7, None, None),
        ("fact_sales", 3, 3, 84),
        ("fact_returns", 1, 1, 10),
    ],
    "campaign_device_dashboard": [
        ("winter", "mobile", 2, 2, 65),
        ("sale", "desktop", 1, 1, 30),
        (None, None, 1, 0, 0),
    ],
    "campaign_touch_attribution": [
        ("first_touch", "winter", 2, 35),
        ("first_touch", "sale", 1, 60),
        ("last_touch", "winter", 1, 5),
        ("last_touch", "sale", 2, 90),
    ],
    "check_foreign_keys": [
        ("pageview_session", 10, 1, 1),
        ("order_session", 5, 2, 1),
        ("session_user", 4, 1, 0),
        ("order_user", 5, 1, 0),
        ("item_order", 5, 0, 1),
        ("refund_order", 4, 0, 1),
        ("item_product", 5, 0, 0),
        ("order_product", 5, 0, 1),
        ("refund_purchase", 4, 1, 0),
    ],
    "check_primary_keys": [
        ("website_pageviews", 3, None, 2, "duplicate"),
        ("order_item_refunds", 40, None, 2, "duplicate"),
        ("shop_users", 1, None, 2, "duplicate"),
        ("products", 10, None, 2, "duplicate"),
        ("user_extracts", 1, None, 2, "duplicate"),
        ("user_extracts", None, None, 1, "null"),
    ],
    "check_star_links": [
        *[(f"fact_sales_dim_{name}", 3, 0, 0) for name in ("date", "product", "user")],
        ("fact_returns_dim_date", 1, 0, 1),
        ("fact_returns_dim_product", 1, 0, 0),
        ("fact_returns_dim_user", 1, 0, 0),
    ],
    "checkout_funnel": [
        ("mobile", 2, 1, 0, 0, 0),
        ("desktop", 1, 1, 1, 1, 1),
        (None, 1, 0, 0, 0, 0),
    ],
    "clean_user_extracts": [(*ANN, "Nice", "South", "FR", datetime(2024, 1, 1, 23))],
    "customer_cohort_revenue": [
        ("2023-12", 0, 1, 1, 1, 30),
        ("2023-12", 1, 1, 1, 1, 60),
        ("2024-01", 0, 1, 1, 1, 5),
    ],
    "device_product_mix": [("lamp", 2, 1, 1, 0.5), ("mug", 0, 1, 0, 0.5)],
    "foreign_key_dependents": [
        ("website_sessions", "website_pageviews", "website_session_id", 8, 3),
        ("website_sessions", "shop_orders", "website_session_id", 2, 2),
        ("shop_users", "website_sessions", "user_id", 3, 2),
        ("shop_users", "shop_orders", "user_id", 4, 3),
        ("shop_orders", "order_items", "order_id", 4, 3),
        ("shop_orders", "order_item_refunds", "order_id", 3, 1),
        ("products", "shop_orders", "primary_product_id", 4, 3),
        ("products", "order_items", "product_id", 5, 3),
    ],
    "landing_page_conversion": [
        ("/", "search", 1, 1, 0, 0),
        ("/", "mail", 1, 0, 1, 1),
        ("/checkout/address", "search", 1, 0, 1, 1),
    ],
    "link_duplicate_accounts": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "link_orders_to_user_history": [
        (20, 1, DEC_30, 30, "linked", None, 0, "Lyon", "North", "FR"),
        (21, 1, JAN_1, 60, "linked", JAN_1, 1, "Nice", "South", "FR"),
        (22, 2, JAN_2, 5, "linked", None, 1, "Bonn", "West", "DE"),
        (23, 3, None, 7, "undated", *[None] * 5),
        (24, None, JAN_2, None, "unknown_user", *[None] * 5),
    ],
    "load_fact_returns": [(DEC_31, 11, 1, 101, 1, 10, 4)],
    "load_fact_sales": [
        (DEC_30, 10, 1, 101, 1, 20, 8),
        (JAN_1, 12, 1, 100, 1, 60, None),
        (JAN_2, 10, 2, 102, 1, 4, 2),
    ],
    "number_refunds": [
        (1, 41, FIRST_REFUND, 20),
        (2, 40, SECOND_REFUND, 20),
        (3, 42, None, 88),
    ],
    "orders_by_page": list(zip(CHECKOUT_URLS, [2, 2, 2, 1])),
    "page_campaign_orders": [
        *[(url, "sale", "mail", 1) for url in CHECKOUT_URLS],
        *[(url, "winter", "search", 1) for url in CHECKOUT_URLS[:3]],
    ],
    "product_net_revenue": [
        ("2023-12", 10, 1, 0, 20, 0, 20, 0),
        ("2023-12", 11, 1, 1, 10, 10, 0, 1),
        ("2024-01", 10, 1, 0, 4, 0, 4, 0),
        ("2024-01", 12, 1, 0, 60, 0, 60, 0),
    ],
    "product_quarter_averages": [
        ("mug", None, None, 7),
        ("lamp", 2023, 4, 30),
        ("lamp", 2024, 1, 32.5),
    ],
    "products_bought_together": [(10, 11, 1, 2, 2, 1)],
    "reconcile_orders_with_items": [
        (22, "mismatch", 5, 4, 2, 2, 1, 1),
        (23, "no_items", 7, None, 3, None, None, 0),
        (24, "no_items", None, None, None, None, 1, 0),
        (77, "no_order", None, 9, None, 1, None, 1),
    ],
    "recoverable_orphans": [("q1", 1, 1)],
    "region_yearly_growth": [
        ("North", "FR", 2023, 30, None, None, None),
        ("North", "FR", 2024, 60, 30, 30, 100),
        ("West", " DE ", 2024, 5, None, None, None),
    ],
    "reload_fact_returned_items": [
        (20, 10, 20, 1, 8, DEC_30),
        (20, 11, 10, 1, 4, DEC_30),
        (21, 12, 60, 1, None, JAN_1),
        (22, 10, 4, 1, 2, JAN_2),
        (77, 11, 9, 1, 1, FEB_1),
    ],
    "return_delays": [(11, 1, 1, 1, 0, 1)],
    "return_patterns_dashboard": [(11, 1, 1, 10)],
    "sales_subtotals": [
        (0, 2023, 10, "FR", 1, 20, 8),
        (0, 2024, 12, "FR", 1, 60, None),
        (0, 2024, 10, "DE", 1, 4, 2),
        (1, 2023, 10, None, 1, 20, 8),
        (1, 2024, 12, None, 1, 60, None),
        (1, 2024, 10, None, 1, 4, 2),
        (2, 2023, None, "FR", 1, 20, 8),
        (2, 2024, None, "FR", 1, 60, None),
        (2, 2024, None, "DE", 1, 4, 2),
        (3, 2023, None, None, 1, 20, 8),
        (3, 2024, None, None, 2, 64, 2),
        (4, None, 10, "FR", 1, 20, 8),
        (4, None, 12, "FR", 1, 60, None),
        (4, None, 10, "DE", 1, 4, 2),
        (5, None, 10, None, 2, 24, 10),
        (5, None, 12, None, 1, 60, None),
        (6, None, None, "FR", 2, 80, 8),
        (6, None, None, "DE", 1, 4, 2),
        (7, None, None, None, 3, 84, 10),
    ],
    "sessionless_buyers": [(3,), (None,)],
    "source_row_counts": [
        ("website_pageviews", 10),
        ("shop_orders", 5),
        ("order_items", 5),
        ("website_sessions", 4),
        ("order_item_refunds", 4),
        ("shop_users", 4),
        ("products", 4),
    ],
    "time_bounds": [
        (datetime(2023, 12, 30, 10), datetime(2024, 1, 2, 11), DEC_30, FEB_1)
    ],
    "validate_session_import": [
        ("website_session_id", 1, 1, 0, 0),
        ("created_at", 2, 0, 1, 0),
        ("user_id", 1, 0, 1, 0),
        ("is_repeat_session", 3, 0, 0, 0),
        ("utm_source", 2, 0, 0, 1),
        ("utm_campaign", 3, 0, 0, 0),
        ("utm_content", 3, 0, 0, 0),
        ("device_type", 3, 0, 0, 0),
        ("http_referer", 3, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_job_returns_expected_rows_in_order(spark, tiny_dir, name):
    assert collect_rows(JOBS[name](spark, tiny_dir)) == EXPECTED_ORDERED_ROWS[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED_ROWS)
def test_job_returns_expected_rows_in_any_order(spark, tiny_dir, name):
    assert bag(JOBS[name](spark, tiny_dir)) == bag(EXPECTED_UNORDERED_ROWS[name])


def test_wide_view_has_one_row_per_pageview_and_item_for_complete_orders(
    spark, tiny_dir
):
    columns = [
        "order_id",
        "first_name",
        "device_type",
        "pageview_url",
        "item_product_id",
    ]
    assert bag(JOBS["order_wide_view"](spark, tiny_dir).select(columns)) == bag(
        [
            *[
                (20, "Ann", "desktop", url, product_id)
                for url in CHECKOUT_URLS
                for product_id in (10, 11)
            ],
            (21, "Ann", "mobile", "/", 12),
            *[(22, "Bo", "mobile", url, 10) for url in CHECKOUT_URLS[1:3]],
        ]
    )


def test_previews_return_first_rows_without_duplicates(spark, tiny_dir):
    pageviews = collect_rows(JOBS["preview_pageviews"](spark, tiny_dir))
    assert [row[0] for row in pageviews] == [*range(1, 10)]
    assert [row[0] for row in collect_rows(JOBS["preview_table"](spark, tiny_dir))] == [
        *range(20, 25)
    ]


def test_schema_validation_report_counts_include_duplicates_and_nulls(spark, tiny_dir):
    report = collect_rows(JOBS["validate_source_schemas"](spark, tiny_dir))
    assert len(report) == 44
    assert ("website_pageviews", "pageview_url", 500, 10, 1, 0) in report
    assert ("shop_orders", "cogs_usd", None, 5, 2, 0) in report
