"""Edge case tests for the calendar, money and text functions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_attributes, in_month, get_month_bounds
from starmart.functions.money import average, percentage
from starmart.functions.text import normalize_email, strict_cast, trim_to_null
from starmart.schemas import DATE, FLAG, ID, MONEY, TIMESTAMP
from tests.messy_shop import BAD_NUMBERS, BAD_TIMES, SMALLEST_ID
from tests.support import create_dataframe, collect_rows


def evaluate_expression(spark, expression, data_type, values):
    df = create_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def test_calendar_attributes_match_reference_over_fifty_years(spark):
    days = [date(1990, 1, 1) + timedelta(days=n) for n in range(50 * 366)]

    def get_expected_attributes(day):
        january_4 = date(day.year, 1, 4)
        week = (day - (january_4 - timedelta(days=january_4.weekday()))).days // 7 + 1
        date_parts = (day.day, day.month, f"{day:%B}", day.year, (day.month + 2) // 3)
        return (day, *date_parts, week, f"{day:%A}", int(day.weekday() >= 5))

    dates_df = create_dataframe(spark, "date date", [(day,) for day in days])
    assert collect_rows(dates_df.withColumns(calendar_attributes("date"))) == [
        *map(get_expected_attributes, days)
    ]


def test_month_range_includes_entire_last_day(spark):
    timestamps = [
        "2024-01-31 23:59:59",
        "2024-02-01",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        None,
    ]
    actual = evaluate_expression(
        spark, in_month("value", "2024-02"), "timestamp_ntz", timestamps
    )
    assert actual == [False, True, True, False, None]
    assert get_month_bounds("2023-12") == (date(2023, 12, 1), date(2024, 1, 1))


@pytest.mark.parametrize(
    ("total", "rows", "expected"),
    [
        ("10.00", 2, Decimal("5")),
        ("0.01", 20_000, Decimal("0.000001")),
        ("-0.01", 20_000, Decimal("-0.000001")),
        ("1000000.00", 2_000_000_000_001, Decimal("0")),
        (None, 3, None),
    ],
)
def test_average_rounds_half_away_from_zero_without_double_rounding(
    spark, total, rows, expected
):
    expression = average(F.col("value"), F.lit(rows).cast("bigint"))
    assert evaluate_expression(spark, expression, "decimal(31,2)", [total]) == [
        expected
    ]


def test_percentage_is_null_for_zero_denominator(spark):
    expression = percentage(F.lit(Decimal("1.00")), F.col("value"))
    actual = evaluate_expression(
        spark, expression, "decimal(20,2)", ["0", "-20000", "3", None]
    )
    assert actual == [None, Decimal("-0.01"), Decimal("33.33"), None]


def test_trim_to_null_strips_only_ascii_spaces(spark):
    texts = ["  a b ", "\ta\xa0", "  ", "", None]
    assert evaluate_expression(spark, trim_to_null("value"), "string", texts) == [
        "a b",
        "\ta\xa0",
        None,
        None,
        None,
    ]


def test_normalize_email_lowercases_only_ascii_letters(spark):
    # These email addresses are synthetic test data.
    emails = [" Éa@Example.COM ", "no address", None]
    actual = evaluate_expression(spark, normalize_email("value"), "string", emails)
    assert actual == ["Éa@example.com", None, None]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (ID, {"007": 7, str(SMALLEST_ID): SMALLEST_ID}, [*BAD_NUMBERS, " 7", "7\n"]),
        (FLAG, {"32767": 32767}, ["32768"]),
        (MONEY, {"-1.5": Decimal("-1.5"), "2": 2}, ["1.005", "1e2", "100000000.00"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-02", "2024-02-29 x"],
        ),
        (TIMESTAMP, {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}, BAD_TIMES),
    ],
)
def test_strict_cast_parses_only_well_formed_values(spark, kind, accepted, refused):
    actual = evaluate_expression(
        spark, strict_cast(F.col("value"), kind), "string", [*accepted, *refused]
    )
    assert actual == [*accepted.values(), *[None] * len(refused)]
