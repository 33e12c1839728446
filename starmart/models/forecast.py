"""Daily revenue forecasting with a linear trend and yearly and weekly seasonality."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import before, to_day
from starmart.functions.money import sum_or_zero
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop

DAYS_PER_YEAR = 365
# Ridge penalty strength, expressed as an equivalent number of days with no observed effect.
PRIOR_DAYS = 1.0
# History length at which the trend slope is shrunk by half. Longer histories keep nearly all of it.
HALF_TREND_DAYS = 28


def forecast_daily_revenue(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return actual and forecast revenue for ``days`` days beginning at ``start``.

    The model is trained on every day between the first order and ``start``. The same model is
    used for any history length; regularization shrinks effects a short history cannot support.
    """
    series = Scratch("daily-revenue").write(_build_daily_series(orders, start, days))
    forecast = _with_forecast(series.where("offset < 0"), series.where("offset >= 0"))
    return forecast.select("date", "actual_revenue", "forecast_revenue").orderBy("date")


def _build_daily_series(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return zero-filled revenue per day ``offset`` from ``start``, over history and horizon."""
    daily_revenue = (
        orders.where(before("created_at", start + timedelta(days=days)))
        .groupBy(F.datediff(to_day("created_at"), F.lit(start)).alias("offset"))
        .agg(sum_or_zero("price_usd").alias("revenue"))
    )
    offsets = F.sequence(F.least(F.min("offset"), F.lit(0)), F.lit(days - 1))
    return (
        daily_revenue.select(F.explode(offsets).alias("offset"))
        .unionByName(daily_revenue, allowMissingColumns=True)
        .groupBy("offset")
        .agg(sum_or_zero("revenue").alias("actual_revenue"))
        .withColumn("date", F.date_add(F.lit(start), "offset"))
    )


def _with_forecast(history: DataFrame, future: DataFrame) -> DataFrame:
    """Add ``forecast_revenue`` by fitting a linear trend, then a ridge regression on top of it.

    The regression uses a square-root transform to dampen outliers, and its weekday and half-month
    effects are multiplicative on the trend. Both fits are closed-form, so neither can diverge.
    """
    revenue = F.greatest(F.col("actual_revenue").cast("double"), F.lit(0.0))
    offset = F.col("offset")
    history_days, mean, covariance, label_stddev = history.agg(
        F.count("*"),
        F.avg(revenue),
        F.covar_pop(revenue, offset),
        F.stddev_pop(F.sqrt(revenue)),
    ).first()
    if not label_stddev:
        return future.withColumn("forecast_revenue", F.lit(mean or 0.0))
    slope = (
        12
        * covariance
        * history_days
        / (history_days**3 - history_days + HALF_TREND_DAYS**3)
    )
    trend = 1 + slope / mean * (offset + (history_days + 1) / 2)
    features = _build_features(F.sqrt(F.greatest(trend, F.lit(0.0))))
    regression = LinearRegression(
        solver="normal", regParam=PRIOR_DAYS / history_days, standardization=False
    )
    model = regression.fit(
        history.select(
            features.alias("features"), (F.sqrt(revenue) / label_stddev).alias("label")
        )
    )
    # Correct the back-transformation bias: E[X^2] = E[X]^2 + Var(X).
    expected = (
        F.greatest("prediction", F.lit(0.0)) ** 2 + model.summary.meanSquaredError
    )
    predictions = model.transform(future.withColumn("features", features))
    return predictions.withColumn("forecast_revenue", expected * label_stddev**2)


def _build_features(level: Column) -> Column:
    """Build level, drift and seasonal features, scaling the level up so it is barely penalized."""
    half_month = 2 * (F.month("date") - 1) + (F.dayofmonth("date") > 15).cast("int")
    terms = [
        F.lit(math.sqrt(DAYS_PER_YEAR)),
        F.col("offset") / DAYS_PER_YEAR,
        *[F.weekday("date") == day for day in range(7)],
        *[half_month == period for period in range(24)],
    ]
    return array_to_vector(F.array(*[level * term.cast("double") for term in terms]))


def run_forecast_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    *,
    start: date = date(2024, 10, 1),
    days: int = 92
) -> DataFrame:
    """Forecast daily revenue from orders before ``start`` and return it alongside actuals."""
    return forecast_daily_revenue(Shop(spark, source_dir).orders, start, days)
