"""Date and duration expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, month, sequence, substring, trunc, when, year

from salesmart.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_of(timestamp), "month")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return substring(date_of(timestamp).cast("string"), 1, 7)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates: January 31 to February 1 is 1."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as an exact decimal; negative if ``end`` precedes ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration between two timestamps in fractional hours."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration between two timestamps in fractional 24-hour days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day in an inclusive range; none if the bounds are null or reversed."""
    start, end = as_column(start), as_column(end)
    return explode(when(start <= end, sequence(start, end)))
