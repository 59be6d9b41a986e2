"""Tests for the safe casts, using edge cases and fuzzing against Python reference parsers."""

import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salesmart.functions.casts import try_double, try_integer, try_timestamp
from salesmart.session import session_settings

ASCII_SPACE = " \t\n\v\f\r"
FINITE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# The malformed values below are synthetic.
TIMES = {
    "2018-03-07 10:15:42": datetime(2018, 3, 7, 10, 15, 42),
    "2018-03-07": datetime(2018, 3, 7),
    "\t2018-3-7T9:5\n": datetime(2018, 3, 7, 9, 5),
    "2016-02-29 23:59:59.9999999": datetime(2016, 2, 29, 23, 59, 59, 999999),
    "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    "0999-01-01 00:00:00": datetime(999, 1, 1),
    **dict.fromkeys(
        ["", " ", "2018", "2018-03", "2018-03-07 10", "2018-03-07T", "epoch", "now"]
    ),
    **dict.fromkeys(
        ["2018-02-30", "2018-03-07 24:00:00", "2018-03-07 10:15:60", "07/03/2018"]
    ),
    **dict.fromkeys(
        ["2018-03-07 10:15:4.", "2018-03-07 10:15:42hs", "0000-01-01 00:00:00"]
    ),
    **dict.fromkeys(
        ["12018-3-07 10:15:42", "+2018-3-07 10:15:42", "2018-03-07 ", None]
    ),
}
DOUBLES = {
    **{"12.5": 12.5, " -.5\r": -0.5, "5.": 5.0, "+1e3": 1000.0, "007": 7.0},
    **{"INF": math.inf, "-Infinity": -math.inf},
    **dict.fromkeys(
        ["", " ", ".", "12,50", "$9.90", "1.5d", "1f", "0x1p3", "0X1P3", "1_000"]
    ),
    **dict.fromkeys(["1e", "--1", "١٢", "\x0112", "1\N{NO-BREAK SPACE}", None]),
}
INTEGERS = {
    **{
        "12": 12,
        "4.5": 5,
        "-2.5": -3,
        " +7 ": 7,
        "1e3": 1000,
        ".5": 1,
        "000000000000012": 12,
    },
    **{"0.49999999999999999999": 0, "1e-999999999": 0, "0e99": 0},
    **{"2147483647.4": 2**31 - 1, "-2147483648": -(2**31)},
    **dict.fromkeys(
        ["2147483647.5", "2147483648", "1e999999999", "nan", "inf", "3d", "", None]
    ),
}


def cast_all(spark, cast, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.selectExpr("text", cast("text")).collect())


def read_time(text):
    pattern = (
        r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d+))?)?)?"
    )
    if not (match := re.fullmatch(pattern, text.strip(ASCII_SPACE), re.ASCII)):
        return None
    *fields, fraction = match.groups("0")
    try:
        return datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def read_double(text):
    return (
        float(text) if re.fullmatch(FINITE, text.strip(ASCII_SPACE), re.ASCII) else None
    )


def read_integer(text):
    if (number := read_double(text)) is None or abs(number) > 1e10:
        return None
    rounded = int(Decimal(text.strip()).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("cast", "expected"),
    [(try_timestamp, TIMES), (try_double, DOUBLES), (try_integer, INTEGERS)],
)
def test_casts_handle_edge_cases(spark, cast, expected, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert cast_all(spark, cast, expected) == expected


def test_nan_parsing_is_case_insensitive(spark):
    assert all(
        map(math.isnan, cast_all(spark, try_double, ["NaN", " nan", "NAN"]).values())
    )


@pytest.mark.parametrize(
    ("cast", "read", "originals"),
    [
        (
            try_timestamp,
            read_time,
            ["2018-03-07 10:15:42", "2018-12-31", "2020-2-29T1:2:3.45"],
        ),
        (try_double, read_double, ["12.50", "-0.5e-3", "0x1p3", "7"]),
        (try_integer, read_integer, ["12.50", "-2147483648", "25e-1", "7"]),
    ],
)
def test_casts_match_reference_parsers_on_fuzzed_inputs(spark, cast, read, originals):
    rng = random.Random(1)

    def make_fuzzed_input():
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"0123456789+-.:,eEdfxT \t\n\x01é"])
            text = text[:index] + replacement + text[index + rng.randint(0, 1) :]
        return text

    inputs = {make_fuzzed_input() for _ in range(30_000)}
    assert cast_all(spark, cast, inputs) == {text: read(text) for text in inputs}
