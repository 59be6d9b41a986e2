"""Safe casts from strings that return null for malformed values and never raise.

Spark's built-in ``try_cast`` is too lenient for exports: it parses ``2018-03`` as a timestamp and
``3d`` as a number, yet rejects ``4.5`` as an integer. These casts validate the format first.
A fast path of byte comparisons handles the common format, so the regular expressions, which cost
more than the cast itself, run only on unusual values.

Each function takes a column name and returns a SQL expression string, usable in both DataFrames
and catalog view definitions.
"""

# YYYY-MM-DD, optionally with hh:mm, hh:mm:ss or hh:mm:ss.fraction after a space or a T.
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d++)?)?)?"
)
# Digits with optional sign, decimal point and exponent, or one of the non-finite values.
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity))"
)


def _matches(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^\s*+{pattern}\s*+\z'"


def _ends_in_digit(column: str) -> str:
    return f"contains('0123456789', substr({column}, -1))"


def try_timestamp(column: str) -> str:
    """Cast to TIMESTAMP_NTZ, truncating to microseconds and ignoring the session time zone."""
    fast_path = (
        f"octet_length({column}) = 19 AND {column} >= '1' AND instr({column}, '-') = 5"
        f" AND instr({column}, ':') = 14 AND substr({column}, 17, 1) = ':'"
        f" AND {_ends_in_digit(column)}"
    )
    return (
        f"CASE WHEN ({fast_path}) OR {_matches(column, _TIMESTAMP_PATTERN)}"
        f" THEN try_cast({column} AS TIMESTAMP_NTZ) END"
    )


def try_double(column: str) -> str:
    """Cast decimal notation to DOUBLE. Hexadecimal and ``d`` or ``f`` suffixes return null."""
    fast_path = (
        f"{column} >= '+' AND {_ends_in_digit(column)}"
        f" AND NOT contains({column}, 'x') AND NOT contains({column}, 'X')"
    )
    return (
        f"CASE WHEN ({fast_path}) OR {_matches(column, _NUMBER_PATTERN)}"
        f" THEN try_cast({column} AS DOUBLE) END"
    )


def try_integer(column: str) -> str:
    """Cast a finite number to a 32-bit integer, rounding half away from zero."""
    # The decimal cast rounds the input digits exactly. Check the magnitude first to exclude
    # extreme exponents, which that cast would expand digit by digit.
    magnitude = f"abs(try_cast({column} AS DOUBLE))"
    return (
        f"CASE WHEN {column} RLIKE r'^\\d++\\z' THEN try_cast({column} AS INT)"
        f" WHEN NOT {_matches(column, _NUMBER_PATTERN)} THEN NULL"
        f" WHEN {magnitude} < 0.25 THEN 0"
        f" WHEN {magnitude} < 3e9 THEN try_cast(try_cast({column} AS DECIMAL(10, 0)) AS INT) END"
    )


CASTS = {"timestamp": try_timestamp, "double": try_double, "integer": try_integer}
