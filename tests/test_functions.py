"""Tests for money, date, text and distance expressions against hand-computed values."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from salesmart.functions import dates, geo, ids, money, text
from tests.support import rows_of


def evaluate(spark, expression, schema, inputs):
    """Map each input (a single value or a tuple of values) to the expression's result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = rows_of(spark.createDataFrame(rows, schema).select(expression))
    return {value: result for value, (result,) in zip(inputs, results, strict=True)}


def test_cents_rounds_decimal_ties_away_from_zero(spark):
    expected = {19.9: 1990, 1.005: 101, -1.005: -101, 0.125: 13, 0.0049: 0, 2.675: 268}
    expected |= dict.fromkeys([None, math.inf, math.nan])
    assert evaluate(spark, money.cents("x"), "x double", expected) == expected


@pytest.mark.parametrize("convert", [money.cents, money.as_decimal])
def test_amount_overflow_raises_instead_of_returning_null(spark, convert):
    with pytest.raises(Exception, match="1.0E300 is too large"):
        evaluate(spark, convert("x"), "x double", [1e300])


def test_divide_and_round_is_exact_at_and_near_ties(spark):
    expected = {
        (Decimal("20.01"), 2): 10.01,
        (Decimal("-20.01"), 2): -10.01,
        (Decimal("49999.99"), 10_000_000): 0.0,
        (Decimal("1"), 0): None,
        (None, 3): None,
    }
    ratio = money.divide_and_round(col("total"), col("n"))
    assert evaluate(spark, ratio, "total decimal(34,6), n long", expected) == expected


def test_format_currency_scales_by_magnitude_and_rounds_half_to_even(spark):
    expected = {
        **{
            7.4: "$7",
            6.5: "$6",
            999.6: "$1000",
            1000.0: "$1K",
            2500.0: "$2K",
            3500.0: "$4K",
        },
        **{-56_400.0: "$-56K", 1e6: "$1.0M", 3_450_000.0: "$3.4M", 1.15e9: "$1.2B"},
        **{7.496: "$7", 6.504: "$7", 2500.004: "$3K", 1234e9: "$1234.0B", None: None},
    }
    assert evaluate(spark, money.format_currency("x"), "x double", expected) == expected


def test_calendar_months_between_ignores_day_of_month(spark):
    expected = {
        (date(2018, 1, 31), date(2018, 2, 1)): 1,
        (date(2018, 1, 1), date(2018, 1, 31)): 0,
        (date(2017, 11, 30), date(2019, 1, 1)): 14,
    }
    assert (
        evaluate(
            spark, dates.calendar_months_between("a", "b"), "a date, b date", expected
        )
        == expected
    )


def test_hours_between_ignores_session_dst_transitions(spark):
    expected = {
        ("2017-10-14 12:00:00", "2017-10-15 00:30:00"): 12.5,
        ("2017-10-16 00:00:00", "2017-10-14 00:00:00"): -48.0,
        ("2018-01-01 00:00:00", "2018-01-01 00:00:00.36"): 0.0001,
    }
    hours = dates.hours_between(*(col(name).cast("timestamp_ntz") for name in "ab"))
    assert evaluate(spark, hours, "a string, b string", expected) == pytest.approx(
        expected
    )


def test_explode_date_range_includes_leap_days_and_skips_invalid_ranges(spark):
    start, end = date(2020, 2, 28), date(2020, 3, 1)
    ranges_df = spark.createDataFrame(
        [(start, end), (end, start), (None, end)], "a date, b date"
    )
    days = rows_of(ranges_df.select(dates.explode_date_range("a", "b")))
    assert days == [(start,), (date(2020, 2, 29),), (end,)]


def test_normalize_label_trims_only_spaces(spark):
    expected = {
        " Toys ": "Toys",
        "tools\t": "tools\t",
        "  ": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, text.normalize_label("x"), "x string", expected) == expected


def test_normalize_text_ignores_case_accents_whitespace_and_unicode_form(spark):
    expected = dict.fromkeys(["São Zé", "SAO \t ZE\n", " são zé"], "sao ze")
    expected |= {"Łódź": "łodz", " ": "", None: None}
    assert evaluate(spark, text.normalize_text("x"), "x string", expected) == expected


def test_distance_km_returns_great_circle_distance(spark):
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    expected = {
        ((0.0, 0.0), (90.0, 0.0)): pytest.approx(half_circumference / 2),
        ((12.0, 20.0), (-12.0, -160.0)): pytest.approx(half_circumference),
        ((5.0, 5.0), (5.0, 5.0)): 0.0,
        ((5.0, 5.0), None): None,
    }
    schema = "a struct<lat: double, lng: double>, b struct<lat: double, lng: double>"
    assert evaluate(spark, geo.distance_km("a", "b"), schema, expected) == expected


def test_packed_ids_round_trip_without_collisions(spark):
    near_hex_ids = ["6A" * 16, "6a" * 16 + "\n", " " + "6a" * 16, "6a" * 15, "6g" * 16]
    order_ids = [
        "6a" * 16,
        *near_hex_ids,
        "j" * 16,
        " " + "j" * 15,
        "j" * 15,
        "é" * 8,
        "\0",
        "",
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(order_ids)), "row_id int, order_id string"
    )
    packed_df = ids.pack_ids(df)
    assert packed_df.first() == (0, b"j" * 16)
    assert packed_df.select("order_id").distinct().count() == len(order_ids)
    assert rows_of(ids.unpack_ids(packed_df, df)) == list(enumerate(order_ids))
