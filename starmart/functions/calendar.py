"""Calendar expressions. None of them depends on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(column: str) -> Column:
    """The calendar day of a time column."""
    return F.col(column).cast("date")


def to_month_start(column: str) -> Column:
    """The first day of the month of a time column; much cheaper to group by than its label."""
    return F.trunc(to_day(column), "month")


def to_epoch_hour(column: str) -> Column:
    """The hour of a time column, counted from the start of 1970."""
    return F.unix_date(to_day(column)).cast("bigint") * 24 + F.hour(column)


def format_month(column: str) -> Column:
    """The month of a date column, written YYYY-MM."""
    return F.date_format(column, "yyyy-MM")


def weekday_name(day: Column) -> Column:
    """The full English name of a date's day of the week."""
    return F.date_format(day, "EEEE")


def week_of_calendar_year(day: Column) -> Column:
    """The week number from 0 to 53, which never belongs to a neighbouring year.

    It is the ISO week, except that January days of last year's final week get 0 and December
    days of next year's first week get 53.
    """
    iso_week, month = F.weekofyear(day), F.month(day)
    return (
        F.when((month == 1) & (iso_week >= 52), 0)
        .when((month == 12) & (iso_week == 1), 53)
        .otherwise(iso_week)
    )


def calendar_attributes(column: str) -> dict[str, Column]:
    """The attributes that the date dimension holds for a date column, by name."""
    day = F.col(column)
    return {
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "year": F.year(day),
        "quarter": F.quarter(day),
        "week": week_of_calendar_year(day),
        "weekday_name": weekday_name(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
    }


def get_month_bounds(month: str) -> tuple[date, date]:
    """The first day of a month written YYYY-MM, and the first day of the month after it."""
    first = date.fromisoformat(f"{month}-01")
    return first, (first + timedelta(days=31)).replace(day=1)


def in_month(column: str, month: str) -> Column:
    """Whether a date or time lies in a month, as a plain range that a scan can push down."""
    first, following = get_month_bounds(month)
    return (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(following))


def before(column: str, cutoff: date) -> Column:
    """Whether a time lies before a day. Undated rows do not, so the negation keeps them."""
    return F.col(column).isNotNull() & (F.col(column) < F.lit(cutoff))
