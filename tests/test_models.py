"""Tests that compare the models with simple baselines on held-out data and check for leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from starmart.functions.calendar import before
from starmart.models import forecast, propensity, recommender, segments
from starmart.schemas import ORDERS, SESSIONS
from starmart.sources.shop import Shop
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    query_duckdb,
    collect_rows,
)

CUTOFF = date(2024, 1, 1)
FORECAST_START = date(2024, 10, 1)

SESSION_OUTCOMES_SQL = """
    select s.*, (o.website_session_id is not null)::int as converted, converted as known
    from website_sessions s
    left join (select distinct website_session_id from shop_orders) o using (website_session_id)
"""
ITEM_OUTCOMES_SQL = """
    select i.*, (r.order_item_id is not null)::int as refunded,
        coalesce(r.earliest < '2024-01-01', false)::int as known
    from order_items i
    left join (
        select order_item_id, min(created_at) as earliest from order_item_refunds group by all
    ) r using (order_item_id)
"""
CUSTOMER_METRICS_SQL = """
    select user_id, max(max(created_at::date)) over () - max(created_at::date) as recency_days,
        count(*) as order_count, coalesce(sum(price_usd), 0) as total_spent
    from shop_orders where user_id is not null and created_at is not null group by user_id
"""
FIRST_PURCHASES_SQL = """
    select user_id, product_id, min(o.created_at) < '2024-01-01'
    from order_items join shop_orders o using (order_id) semi join products using (product_id)
    where user_id is not null and o.created_at is not null group by all
"""
DAILY_REVENUE_SQL = """
    select day::date as date, coalesce(sum(price_usd), 0) as actual_revenue
    from generate_series(date '{}', date '{}', interval 1 day) days (day)
    left join shop_orders on created_at::date = day group by all
"""


def compute_auc(labels_and_scores):
    labels, scores = map(pd.Series, zip(*labels_and_scores))
    positives = labels.sum()
    negatives = (1 - labels).sum()
    assert min(positives, negatives) >= 500
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def compute_group_baseline_auc(source_dir, outcomes_sql, label_column, group_by):
    """Return the AUC of a baseline that scores each row with its group's training positive rate."""
    rate_sql = "avg(known) filter (created_at < '2024-01-01') over"
    sql = f"""
        select {label_column}, coalesce({rate_sql} (partition by {group_by}), {rate_sql} ())
        from ({outcomes_sql}) qualify created_at >= '2024-01-01'
    """
    return compute_auc(query_duckdb(source_dir, sql)[1])


@pytest.mark.parametrize(
    ("job", "outcomes"),
    [
        (propensity.run_predict_session_conversion, SESSION_OUTCOMES_SQL),
        (propensity.run_predict_item_refund, ITEM_OUTCOMES_SQL),
    ],
    ids=["sessions", "items"],
)
def test_every_holdout_row_has_label_and_probability(spark, any_dir, job, outcomes):
    scored_df = job(spark, any_dir)
    sql = f"select {', '.join(scored_df.columns[:2])} from ({outcomes}) where created_at >= '{CUTOFF}'"
    assert_matches_sql(scored_df.drop("probability"), any_dir, sql)
    assert all(0 <= row[2] <= 1 for row in collect_rows(scored_df))


def test_conversion_auc_beats_campaign_and_device_baseline(spark, full_dir):
    scored_df = propensity.run_predict_session_conversion(spark, full_dir)
    auc = compute_auc(collect_rows(scored_df.select("converted", "probability")))
    baseline_auc = compute_group_baseline_auc(
        full_dir, SESSION_OUTCOMES_SQL, "converted", "utm_campaign, device_type"
    )
    assert auc > baseline_auc


def test_refund_auc_is_comparable_to_product_baseline(spark, full_dir):
    scored_df = propensity.run_predict_item_refund(spark, full_dir)
    auc = compute_auc(collect_rows(scored_df.select("refunded", "probability")))
    baseline_auc = compute_group_baseline_auc(
        full_dir, ITEM_OUTCOMES_SQL, "refunded", "product_id"
    )
    assert auc > baseline_auc - 0.01


def collect_probabilities(scored_df):
    return {key: probability for key, _, probability in collect_rows(scored_df)}


def test_holdout_labels_do_not_leak_into_conversion_predictions(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    train_sessions_df = shop.sessions.where(before("created_at", CUTOFF))
    train_orders_df = shop.orders.join(
        train_sessions_df, "website_session_id", "left_semi"
    )
    full_data_scores, train_only_scores = (
        collect_probabilities(
            propensity.predict_session_conversion(shop.sessions, orders_df, CUTOFF)
        )
        for orders_df in (shop.orders, train_orders_df)
    )
    assert full_data_scores == pytest.approx(train_only_scores, rel=1e-9)


def test_future_and_undated_refunds_do_not_leak_into_predictions(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    full_data_scores, train_only_scores = (
        collect_probabilities(
            propensity.predict_item_refund(shop.items, refunds_df, CUTOFF)
        )
        for refunds_df in (
            shop.refunds,
            shop.refunds.where(before("created_at", CUTOFF)),
        )
    )
    assert full_data_scores == pytest.approx(train_only_scores, rel=1e-9)


def test_single_class_training_data_yields_smoothed_rate(spark):
    sessions_df = create_dataframe(
        spark, SESSIONS, [(1, "2023-01-01"), (2, "2023-01-01"), (3, "2024-01-01")]
    )
    scored_df = propensity.predict_session_conversion(
        sessions_df, create_dataframe(spark, ORDERS, []), CUTOFF
    )
    assert collect_rows(scored_df) == [(3, 0, 0.25)]


def test_forecast_is_finite_and_non_negative_for_every_day(spark, any_dir):
    forecast_df = forecast.run_forecast_daily_revenue(spark, any_dir)
    actuals_sql = DAILY_REVENUE_SQL.format("2024-10-01", "2024-12-31")
    assert_matches_sql(forecast_df.drop("forecast_revenue"), any_dir, actuals_sql)
    assert all(0 <= row[2] < math.inf for row in collect_rows(forecast_df))


def test_forecast_beats_previous_quarter_mean_baseline(spark, full_dir):
    rows = collect_rows(forecast.run_forecast_daily_revenue(spark, full_dir))
    actual, predicted = np.array([row[1:] for row in rows], dtype=float).T
    _, previous_quarter = query_duckdb(
        full_dir, DAILY_REVENUE_SQL.format("2024-07-01", "2024-09-30")
    )
    baseline = np.mean([float(revenue) for _, revenue in previous_quarter])
    assert np.linalg.norm(actual - predicted) < 0.8 * np.linalg.norm(actual - baseline)


def test_future_orders_do_not_leak_into_forecast(spark, sample_dir):
    orders_df = Shop(spark, sample_dir).orders
    full_data_forecast, train_only_forecast = (
        [
            row[2]
            for row in collect_rows(
                forecast.forecast_daily_revenue(input_df, FORECAST_START, 92)
            )
        ]
        for input_df in (
            orders_df,
            orders_df.where(before("created_at", FORECAST_START)),
        )
    )
    assert full_data_forecast == pytest.approx(train_only_forecast, rel=1e-9)


@pytest.mark.parametrize("known_days", [1, 28, 800])
def test_forecast_extrapolates_constant_revenue(spark, known_days):
    days = [datetime(2024, 10, 1) - timedelta(days=n + 1) for n in range(known_days)]
    orders_df = create_dataframe(
        spark, ORDERS, [(n, day, 1, 1, 1, "50.00") for n, day in enumerate(days)]
    )
    predicted = collect_rows(
        forecast.forecast_daily_revenue(orders_df, FORECAST_START, 9)
    )
    assert [row[2] for row in predicted] == pytest.approx([50] * 9, rel=1e-3)


def run_revenue_forecast(spark, revenue_by_offset):
    """Return a 92-day forecast from one order per day offset, relative to the forecast start."""
    start = datetime(2024, 10, 1)
    orders = [
        (n, start + timedelta(n), 1, 1, 1, price)
        for n, price in revenue_by_offset.items()
    ]
    forecast_df = forecast.forecast_daily_revenue(
        create_dataframe(spark, ORDERS, orders), FORECAST_START, 92
    )
    return np.array([row[2] for row in collect_rows(forecast_df)])


@pytest.mark.parametrize("first_revenue", [0, 1_000])
def test_forecast_follows_trend_with_less_than_a_year_of_history(spark, first_revenue):
    revenue = first_revenue + 5 * np.arange(360 + 92)
    predicted = run_revenue_forecast(spark, dict(zip(range(-360, 0), revenue)))
    actual = revenue[360:]
    baseline = revenue[360 - 92 : 360].mean()
    assert np.linalg.norm(actual - predicted) < 0.1 * np.linalg.norm(actual - baseline)


def test_forecast_is_stable_with_one_extra_day_of_history(spark):
    forecast_364, forecast_365 = (
        run_revenue_forecast(
            spark,
            {day: 2_500 + 4 * day + 90 * (day % 7) for day in range(-history_days, 0)},
        )
        for history_days in (364, 365)
    )
    assert forecast_364 == pytest.approx(forecast_365, rel=0.01)


def test_early_history_influences_forecast(spark):
    recent_revenue = dict.fromkeys(range(-2_000, 0), 100)
    growth_forecast, flat_forecast = (
        run_revenue_forecast(
            spark, dict.fromkeys(range(-2_900, -2_000), early_revenue) | recent_revenue
        )
        for early_revenue in (10, 100)
    )
    assert flat_forecast == pytest.approx(100)
    assert all(growth_forecast > 1.01 * flat_forecast)


@pytest.mark.parametrize("days_before", [1, 340, 1_800])
def test_forecast_is_robust_to_outlier_in_sparse_history(spark, days_before):
    outlier_date = datetime(2024, 10, 1) - timedelta(days=days_before)
    orders_df = create_dataframe(
        spark,
        ORDERS,
        [(1, "2021-01-01", 1, 1, 1, 1), (2, outlier_date, 1, 1, 1, 10**7)],
    )
    predicted = collect_rows(
        forecast.forecast_daily_revenue(orders_df, FORECAST_START, 92)
    )
    assert all(0 <= row[2] < 10**5 for row in predicted)


def test_every_customer_has_rfm_metrics_and_segment(spark, any_dir):
    segments_df = segments.run_segment_customers(spark, any_dir)
    assert_matches_sql(segments_df.drop("segment"), any_dir, CUSTOMER_METRICS_SQL)
    assert {row[-1] for row in collect_rows(segments_df)} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, data_root, scale):
    rows = np.array(
        collect_rows(segments.run_segment_customers(spark, data_root / scale)),
        dtype=float,
    )
    log_features = np.log1p(np.maximum(rows[:, 1:4], 0))
    labels = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.4 * (points**2).sum()


@pytest.mark.parametrize(
    ("prices", "expected"), [([5, 5], [0, 0]), ([90, 5, 5], [1, 0, 0])]
)
def test_few_distinct_customers_yield_fewer_segments_ordered_by_spend(
    spark, prices, expected
):
    orders = [(n, "2024-01-01", n, None, None, price) for n, price in enumerate(prices)]
    segments_df = segments.segment_customers(create_dataframe(spark, ORDERS, orders), 5)
    assert [row[-1] for row in sorted(collect_rows(segments_df))] == expected


def get_purchase_histories(source_dir):
    """Return each user's products, split by first purchase: before the cutoff, and on or after."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user, product, is_before_cutoff in query_duckdb(
        source_dir, FIRST_PURCHASES_SQL
    )[1]:
        (train_purchases if is_before_cutoff else holdout_purchases)[user].add(product)
    return dict(train_purchases), dict(holdout_purchases)


def collect_recommendations(spark, source_dir):
    recommendations = defaultdict(list)
    rows = collect_rows(recommender.run_recommend_products(spark, source_dir))
    for user, rank, product in sorted(rows):
        recommendations[user].append(product)
        assert rank == len(recommendations[user])
    return recommendations


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, any_dir):
    train_purchases, _ = get_purchase_histories(any_dir)
    sold_products = set().union(*train_purchases.values())
    recommendations = collect_recommendations(spark, any_dir)
    assert set(recommendations) <= set(train_purchases)
    for user, products in train_purchases.items():
        assert set(recommendations[user]) <= sold_products - products
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == min(5, len(sold_products - products))
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, full_dir):
    train_purchases, holdout_purchases = get_purchase_histories(full_dir)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning_users = holdout_purchases.keys() & train_purchases.keys()
    recommendations = collect_recommendations(spark, full_dir)
    hits = sum(
        not holdout_purchases[user].isdisjoint(recommendations[user])
        for user in returning_users
    )
    baseline_hits = sum(
        not holdout_purchases[user].isdisjoint(
            [p for p in best_sellers if p not in train_purchases[user]][:5]
        )
        for user in returning_users
    )
    assert len(returning_users) >= 500
    assert hits > 1.2 * baseline_hits
