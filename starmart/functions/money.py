"""Money arithmetic. Amounts stay decimal, so totals do not depend on the order of addition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY_AVERAGE, MONEY_TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(total(amount), F.lit(0).cast(MONEY_TOTAL))


def average(amount_total: Column, row_count: Column) -> Column:
    """Divide a total by its row count (including null amounts), rounded to six decimal places."""
    quotient = F.try_divide(amount_total.cast(MONEY_TOTAL), row_count)
    return F.round(quotient, MONEY_AVERAGE.scale).cast(MONEY_AVERAGE)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage to two decimal places, or null if ``denominator`` is 0."""
    return (F.round(F.try_divide(numerator, denominator), 4) * 100).cast(MONEY_TOTAL)


def profit() -> Column:
    """Return order price minus cost of goods sold, or null if either is null."""
    return F.col("price_usd") - F.col("cogs_usd")


def extended_price() -> Column:
    """Return order price times item count, for reports that treat the price as a unit price."""
    return F.col("price_usd") * F.col("items_purchased")
